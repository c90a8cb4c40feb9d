"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` columns and drop any others. Every stage returns an empty
table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coterie.llm.minhash import MinHash
from coterie.llm.mixing import mix_sources
from coterie.llm.near_duplicates import drop_near_duplicates
from coterie.llm.quality_classifier import score_quality
from coterie.llm.queries import (
    MIN_QUALITY,
    train_quality_classifier,
    default_repetition_rates,
)
from coterie.llm.repeated_passages import remove_repeated_passages
from coterie.llm.segmentation import encode
from coterie.llm.text import WORD_PATTERN
from coterie.scratch import eager_shuffle_cleanup, snapshot
from coterie.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the ``labels`` table in ``sf_dir``.

    Null and empty texts are scored like any other. Without labels, all rows are kept. Duplicate
    rows are kept or dropped together, and very long texts are scored on all of their passages.
    """
    scored = score_quality(docs, train_quality_classifier(docs, sf_dir))
    return scored.filter(F.col("score") >= MIN_QUALITY).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    Texts without words are not considered duplicates of each other. Very long texts are compared
    on all of their shingles.
    """
    documents = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(documents, MinHash(shingle_words=5, percent=80))


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word span that occurs more than once, and drop documents this empties.

    Documents with nothing removed, including null texts, are unchanged. Passages in duplicate rows
    count as repeats of each other, and very long texts are searched in full.
    """
    cleaned = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS), window_words=35)
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("clean_text"))
    retained = cleaned.filter(is_unchanged | F.col("clean_text").rlike(WORD_PATTERN))
    updated = retained.withColumns({"text": F.col("clean_text"), "n_chars": n_chars})
    return updated.select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight.

    Copies keep their id, and null is treated as its own source. Duplicate rows get the same number
    of copies, and very long texts are sampled whole, never truncated.
    """
    return mix_sources(docs, default_repetition_rates(docs)).select(*DOCUMENT_COLUMNS)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the four best segmentations of each text. A null text has null ids and 0 tokens.

    Duplicate rows are kept and get identical token ids. Very long texts are encoded in full, even
    if they contain no spaces.
    """
    n_tokens = F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_tokens")
    encoded = encode(docs, n_best=4)
    return encoded.select(
        "doc_id", "lang", "source", n_tokens, "ids", "score", "alternatives"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("source_mixing", mix_to_target_weights),
    ("piece_encoding", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing after each one."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            checkpoint = snapshot(stage(spark, docs, sf_dir), replaces=checkpoint)
            docs = checkpoint.frame
    return docs
