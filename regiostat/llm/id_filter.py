"""Dropping most rows that cannot take part in a join, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, in rows of 2**15 each: 4 MB at most, whatever the number of ids.
FILTER_BITS = 25
ROW_BITS = 15


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS))


def bit_rows(ids: DataFrame, column: str) -> DataFrame:
    """A bit table (filter_row, filter_bits) of fixed size, safe to broadcast, in which every id sets a bit.

    The bits of a row are a list of 64-bit numbers, as these are the quickest to look up.
    """
    rows = (ids.select(_place(column).alias("place"))
            .groupBy(F.shiftright("place", ROW_BITS).alias("filter_row"))
            .agg(F.bitmap_construct_agg(F.col("place") % (1 << ROW_BITS)).alias("bitmap")))
    numbers = F.transform(F.sequence(F.lit(1), F.lit(1 << (ROW_BITS - 3)), F.lit(8)), lambda at: F.conv(
        F.hex(F.substring("bitmap", at, F.lit(8))), 16, -10).cast("long"))
    return rows.select("filter_row", numbers.alias("filter_bits"))


def in_bit_row(column: str) -> Column:
    """The condition that joins a row to its part of the bit table."""
    return F.shiftright(_place(column), ROW_BITS) == F.col("filter_row")


def bit_is_set(column: str) -> Column:
    """Whether a joined row's bit is set; null without a part of the table."""
    at = _place(column).bitwiseAND(F.lit((1 << ROW_BITS) - 1)).cast("int")
    # The first of a number's eight bytes is its highest.
    bit = at.bitwiseAND(F.lit(63)).bitwiseXOR(F.lit(56))
    return F.getbit(F.get("filter_bits", F.shiftright(at, 6)), bit) == 1


def possible_rows(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose column may be among ids; few of the others stay as long as ids has some millions."""
    return (rows.join(F.broadcast(bit_rows(ids, column)), in_bit_row(column))
            .where(bit_is_set(column)).select(*(rows[c] for c in rows.columns)))
