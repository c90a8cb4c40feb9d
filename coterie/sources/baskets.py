"""Build a co-purchase graph of items that are repeatedly bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.operators.joins import skew_safe_join
from coterie.operators.partition import with_sizes
from coterie.scratch import materialize


def copurchase_edges(purchases: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return one edge ``src < dst`` per pair of items that share at least two distinct baskets.

    Prefix filtering avoids a quadratic self-join on a huge basket without losing any edges. If two
    items share at least two baskets, the smallest of those cannot be either item's largest basket.
    Each item's largest basket is therefore excluded from candidate generation and checked
    afterwards with a single lookup per pair.
    """
    basket_items = purchases.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    )
    sized_items = materialize(
        with_sizes(basket_items.dropna().distinct(), "basket").filter("size > 1")
    )
    largest_baskets = sized_items.groupBy("item").agg(
        F.max(F.struct("size", "basket")).alias("largest")
    )
    probes = materialize(
        skew_safe_join(sized_items, largest_baskets, "item")
        .filter("basket <> largest.basket")
        .selectExpr(
            "basket", "item", "largest.size AS spare_size", "largest.basket AS spare"
        )
    )
    left, right = (
        probes.toDF("basket", endpoint, f"{endpoint}_size", f"{endpoint}_spare")
        for endpoint in ("src", "dst")
    )

    # Only the smaller of the two excluded baskets can contain both items.
    src_is_smaller = (
        "src_size < dst_size OR (src_size = dst_size AND src_spare < dst_spare)"
    )
    cooccurrences = skew_safe_join(left, right.hint("merge"), "basket").filter(
        "src < dst"
    )
    pair_counts = cooccurrences.groupBy(
        "src",
        "dst",
        F.expr(f"if({src_is_smaller}, src_spare, dst_spare) AS basket"),
        F.expr(f"if({src_is_smaller}, dst, src) AS item"),
    ).count()
    candidates = skew_safe_join(pair_counts, sized_items, ["basket", "item"], "left")
    return materialize(
        candidates.filter("count > 1 OR size IS NOT NULL").select("src", "dst")
    )
