"""Mix sources to target weights by upsampling or downsampling their documents.

Computing the rates shuffles only one row per source and task. Spark broadcasts the materialized
rate table if it is small, so the documents are not shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coterie.functions.columns import total
from coterie.llm.rows import left_join_by_key, uniform
from coterie.llm.text import word_count
from coterie.scratch import materialize, snapshot


def source_sizes(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Return ``(source, source_size)``, summing ``size`` (default: word count) per source.

    A null source forms its own group, and a null size counts as 0.
    """
    size = word_count("text") if size is None else size
    return materialize(
        documents.groupBy("source").agg(total(size).alias("source_size"))
    )


def repetition_rates(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add ``target``, ``rate`` and ``draw`` to distinct ``sources(source, source_size, weight)``.

    Allocates ``budget`` times the total size across the sources in proportion to their weights.
    Each target is capped at ``max_rate`` times its source's size, and the excess is redistributed
    to the other sources, up to their own caps. A source that is empty or has no positive weight
    gets a target and rate of 0. ``draw`` identifies the source's random sample and is set to 0.
    """
    if budget < 0 or max_rate < 0:
        raise ValueError(
            f"budget and max_rate cannot be negative, got {budget} and {max_rate}"
        )
    size = F.zeroifnull("source_size")
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = size * float(max_rate)
    table = snapshot(sources, size=total(size))

    # Water-filling: raise the allocation per unit of weight until no more sources reach their cap.
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= size_per_weight * weight
        n_capped, capped_size, uncapped_weight = table.frame.agg(
            F.count_if(is_capped),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight,
            (budget * table.metrics["size"] - capped_size) / uncapped_weight,
        )
        prev_n_capped = n_capped

    rate = F.when(
        size > 0, F.least(F.lit(float(max_rate)), size_per_weight * weight / size)
    ).otherwise(0.0)
    target = F.least(cap, size_per_weight * weight)
    return table.frame.withColumns({"target": target, "rate": rate, "draw": F.lit(0)})


def select_best_draws(
    documents: DataFrame,
    rates: DataFrame,
    size: Column | None = None,
    seed: int = 0,
    n_draws: int = 32,
) -> DataFrame:
    """Return ``rates`` with each source's ``draw`` set to the one of ``n_draws`` closest to target.

    Independent sampling has high variance if a source has few documents or very skewed document
    sizes. All draws are evaluated in a single scan, which shuffles one row per source and task.
    Use the same ``seed`` when mixing.
    """
    size = word_count("text") if size is None else size
    # Using a generator expression stops Spark from recomputing the size and digest for each draw.
    doc_fields = F.struct(
        F.zeroifnull(size).alias("size"), _document_hash(seed).alias("digest")
    )
    with_rates = _with_rates(
        documents.select("source", F.inline(F.array(doc_fields))), rates
    )
    sample_sizes = (
        F.sum(F.col("size") * _copy_count(F.col("digest"), F.lit(draw)))
        for draw in range(n_draws)
    )
    totals = with_rates.groupBy("source", "target").agg(
        F.array(*sample_sizes).alias("taken")
    )
    errors_expr = (
        "transform(taken, (amount, draw) -> struct(abs(amount - target) AS miss, draw))"
    )
    best_draws = totals.selectExpr(
        "struct(source) AS key", f"array_min({errors_expr}).draw AS draw"
    )
    return materialize(
        left_join_by_key(rates, F.struct("source"), best_draws).fillna({"draw": 0})
    )


def plan_copies(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` and the source's ``source_size``, ``target``, ``rate`` and ``draw``.

    Each document gets ``floor(rate)`` copies, plus one more with probability equal to the rate's
    fractional part. Sampling uses a hash of ``seed``, draw, id and text, so reruns and duplicate
    rows get the same result. Sources missing from ``rates`` get no copies. Documents are never
    split or truncated. Existing columns with the same names are overwritten.
    """
    return _with_rates(documents, rates).withColumn(
        "copies", _copy_count(_document_hash(seed), F.col("draw"))
    )


def _with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    rate_lookup = rates.select(
        F.struct("source").alias("key"), "source_size", "target", "rate", "draw"
    )
    return left_join_by_key(df, F.struct("source"), rate_lookup)


def _document_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _copy_count(digest: Column, draw: Column) -> Column:
    rate = F.zeroifnull("rate")
    return F.floor(rate) + (uniform(digest, draw) < rate - F.floor(rate)).cast("long")


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Explode :func:`plan_copies` into one row per copy, with a zero-based ``copy`` index."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return plan_copies(documents, rates, seed).withColumn(
        "copy", F.explode(copy_indices)
    )
