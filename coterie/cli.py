"""The command line: detect communities, score saved ones, or validate input files."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coterie import scratch
from coterie.functions.objective import DEGREE_MODES
from coterie.plans import jobs
from coterie.session import build_session
from coterie.settings import DEFAULTS, TIE_BREAKS, Settings
from coterie.sources.edge_files import read_edge_list, validate_edge_lines
from coterie.sources.lines import InvalidLineError, read_numbered_lines
from coterie.sources.tables import write_report, write_table

logger = logging.getLogger(__name__)


def _run_detect(spark: SparkSession, args: argparse.Namespace) -> int:
    settings = Settings(
        min_gain=args.min_gain,
        per_edge=args.per_edge,
        max_rounds=args.max_rounds,
        degree_mode=args.degree_mode,
        tie_break=args.tie_break,
    )
    if args.format == "parquet":
        edges = spark.read.parquet(args.edges)
    else:
        quarantine_path = None if args.strict else f"{args.output}/quarantine"
        edges = read_edge_list(spark, args.edges, quarantine_path)
    initial = spark.read.parquet(args.initial) if args.initial else None
    detection = jobs.run_strategy(edges, args.strategy, settings, initial, args.state)
    jobs.save_detection(detection, args.output, text=args.text)
    return 0


def _score(spark: SparkSession, args: argparse.Namespace) -> int:
    scores = jobs.score_files(spark, args.edges, args.communities, args.output)
    write_report(scores, f"{args.output}/report")
    return 0


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> int:
    results = validate_edge_lines(read_numbered_lines(spark, args.edges))
    rejected = write_table(results, f"{args.output}/verdicts").filter("NOT accepted")
    first = rejected.orderBy("file_name").first()
    if first is None:
        return 0
    logger.error(
        "%s:%d: %r", first.file_name, first.first_invalid_no, first.first_invalid_line
    )
    return 1


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="coterie", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, description: str, *inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for input_name in inputs:
            subparser.add_argument(input_name, help=f"a file or folder of {input_name}")
        subparser.add_argument(
            "output", help="the folder to write to; nothing in it is overwritten"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_option = add_command(
        "detect", _run_detect, "Detect the communities of a graph.", "edges"
    ).add_argument
    add_option(
        "--format", choices=("text", "parquet"), default="text", help="of the edges"
    )
    add_option(
        "--strict",
        action="store_true",
        help="fail on an invalid line, not quarantine it",
    )
    add_option("--strategy", choices=jobs.STRATEGIES, default=jobs.MERGE)
    add_option("--initial", help="a Parquet table (id, community) to start from")
    add_option("--state", help="a folder in which rounds are saved for a restart")
    add_option(
        "--min-gain",
        type=float,
        default=DEFAULTS.min_gain,
        help="the least gain to act on",
    )
    add_option(
        "--per-edge", action="store_true", help="divide --min-gain by the edge count"
    )
    add_option("--max-rounds", type=int)
    add_option("--degree-mode", choices=DEGREE_MODES, default=DEFAULTS.degree_mode)
    add_option("--tie-break", choices=TIE_BREAKS, default=DEFAULTS.tie_break)
    add_option(
        "--no-text",
        dest="text",
        action="store_false",
        help="write no community text files",
    )
    add_command(
        "score", _score, "Score community files on a graph.", "edges", "communities"
    )
    add_command(
        "validate",
        _run_validate,
        "Check edge-list files; exit with 1 if any is invalid.",
        "edges",
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command in an existing session, and return its exit status."""
    try:
        return args.run(spark, args)
    except InvalidLineError as error:
        logger.error("%s", error)
        return 1


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coterie").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            return run(spark, args)
        finally:
            scratch.clear(spark)
