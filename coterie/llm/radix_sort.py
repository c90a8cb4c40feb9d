"""Row ranking with a distributed least-significant-digit (LSD) radix sort.

The key columns are packed into one bit string, as short as their ranges allow, and split into
digits. Each digit takes one stable counting sort pass. A pass splits the current order into blocks
of bounded size and builds a digit histogram per block. A prefix sum over the counts, by digit and
then by block, gives the output offset of each (digit, block) group. No group is larger than one
block, so the load stays balanced even if all keys are equal, and no sampling is needed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coterie.scratch import materialize, snapshot, temporary_tables

_SIGN_BIT = -(2**63)


def radix_ranks(
    df: DataFrame,
    id_col: str,
    keys: Sequence[Column],
    digit_bits: int = 12,
    block_rows: int = 2**18,
) -> DataFrame:
    """Return ``(id_col, rank)`` with 1-based ranks in ascending order of the integer ``keys``.

    ``id_col`` must hold distinct non-negative integers and is used to break ties. Keys must not be
    null. Each pass sorts by at most ``digit_bits`` bits.
    """
    if not 0 < digit_bits <= 16 or block_rows < 1:
        raise ValueError(
            f"digit_bits {digit_bits} or block_rows {block_rows} is out of range"
        )
    keys = [key.cast("long") for key in keys]
    ranges = df.agg(
        *(F.array(F.zeroifnull(F.min(k)), F.zeroifnull(F.max(k))) for k in keys)
    )
    digits = _extract_digits(keys, ranges.first(), digit_bits)
    current = df.select(id_col, id_col, F.array(*digits)).toDF("id", "place", "digits")
    with temporary_tables() as persist_result:
        digit_offsets, checkpoint = materialize(_digit_offsets(current)), None
        for pass_index in range(len(digits)):
            if pass_index:
                checkpoint = snapshot(current, replaces=checkpoint)
                current = checkpoint.frame
            current = _counting_sort(current, pass_index, digit_offsets, block_rows)
        return persist_result(
            current.select(F.col("id").alias(id_col), F.expr("place + 1 AS rank"))
        )


def _extract_digits(
    keys: Sequence[Column], ranges: Sequence[Sequence[int]], max_bits: int
) -> list[Column]:
    """Split the composite key into digits, least significant first. A digit may span columns."""
    fields, total_bits = [], 0
    for key, (low, high) in reversed(list(zip(keys, ranges))):
        bits = max(1, (high - low).bit_length())
        unsigned = key - low if bits < 64 else key.bitwiseXOR(_SIGN_BIT)
        fields.append((unsigned, total_bits, total_bits + bits))
        total_bits += bits
    n_passes = -(-total_bits // max_bits)
    width = -(-total_bits // n_passes)

    def extract_digit(low_bit: int) -> Column:
        parts = [
            (
                F.shiftrightunsigned(value, low_bit - start)
                if start <= low_bit
                else F.shiftleft(value, start - low_bit)
            )
            for value, start, stop in fields
            if start < low_bit + width and low_bit < stop
        ]
        return (
            reduce(lambda a, b: a.bitwiseOR(b), parts)
            .bitwiseAND(2**width - 1)
            .cast("int")
        )

    return [extract_digit(low_bit) for low_bit in range(0, total_bits, width)]


def _exclusive_prefix_sum(partition_col: str, order_col: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(partition_col).orderBy(order_col)
    ) - F.col("count")


def _digit_offsets(df: DataFrame) -> DataFrame:
    """Count the rows with a smaller digit, for all passes at once: ``(number, digit, start)``."""
    grouped = df.select(F.posexplode("digits").alias("number", "digit")).groupBy(
        "number", "digit"
    )
    return grouped.count().select(
        "number", "digit", _exclusive_prefix_sum("number", "digit").alias("start")
    )


def _counting_sort(
    df: DataFrame, pass_index: int, digit_offsets: DataFrame, block_rows: int
) -> DataFrame:
    """Update the positions in ``df(id, place, digits)`` with a stable sort by one digit."""
    group_cols = ["digit", "block"]
    df = df.selectExpr(
        "*", f"digits[{pass_index}] AS digit", f"place DIV {block_rows} AS block"
    )
    counts = (
        df.groupBy(*group_cols)
        .count()
        .withColumn("earlier", _exclusive_prefix_sum("digit", "block"))
    )
    # The offsets are small enough to broadcast: one row per digit value.
    offsets = counts.join(
        F.broadcast(digit_offsets.filter(F.col("number") == pass_index)), "digit"
    )
    with_offsets = df.join(
        offsets.selectExpr(*group_cols, "start + earlier AS offset"), group_cols
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy("place")) - 1
    )
    return with_offsets.select(
        "id", (F.col("offset") + local_rank).alias("place"), "digits"
    )
