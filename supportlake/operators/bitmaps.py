"""Sets of integers as bitmaps: one bit for each number, in rows of 4 KB, which are small enough to send to other rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmaps(numbers: DataFrame, number: Column, *by: Column) -> DataFrame:
    """(``by``, _range, _bits): the numbers that occur, for each range of them; NULL is a range of its own."""
    return numbers.groupBy(*by, F.bitmap_bucket_number(number).alias("_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("_bits"))


def in_range(number: Column) -> Column:
    """Condition to join rows with the one bitmap that could hold their number."""
    return F.bitmap_bucket_number(number).eqNullSafe(F.col("_range"))


def is_marked(number: Column) -> Column:
    """Whether the joined bitmap holds the number; false without a bitmap."""
    at = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.col("_bits").isNotNull() & (number.isNull() | (F.getbit(byte, (at % 8).cast("int")) == 1))


def having(rows: DataFrame, key: str, keys: DataFrame, holds: bool = True) -> DataFrame:
    """The rows whose integer ``key`` occurs in ``keys`` (NULL matches NULL), or without ``holds`` the others. The rows are not shuffled."""
    marks = F.broadcast(bitmaps(keys, F.col(key)))
    found = is_marked(F.col(key))
    return rows.join(marks, in_range(F.col(key)), "left").where(found if holds else ~found).select(*rows.columns)
