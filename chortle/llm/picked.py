"""A few rows of a large table, found without shuffling the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of 64 bits in the filter, which is broadcast: 17 million bits in 4 MB.
FILTER_ROWS = 1 << 18


def picked_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` whose values in the columns of ``keys`` are among its distinct, non-null rows.

    A filter of fixed size goes to the table first, with a bit for the hash of
    each key.  Rows that it rules out stay where they are; a join drops those it
    lets through by chance.  The more keys there are, the more rows travel.
    """
    on = keys.columns
    of = F.xxhash64(*on)
    slot, bit = F.pmod(of, F.lit(FILTER_ROWS)), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({', '.join(f'`{c}`' for c in on)}), 32) & 63 AS int))")
    bits = keys.select(slot.alias("_slot"), bit.alias("_bit")).groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))
    near = table.join(F.broadcast(bits), slot == F.col("_slot")).where(F.col("_bits").bitwiseAND(bit) != 0)
    # Not a semi join: Spark would move that below the filter, and shuffle the whole table for it.
    return near.select(*table.columns).join(keys, on).select(*table.columns)
