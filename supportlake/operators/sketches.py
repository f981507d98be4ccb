"""Values that hold at least a given share of the rows, from Spark's frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(values: DataFrame, column: str, min_share: float, error: float) -> DataFrame:
    """(value, est_count, est_share, n) for values whose estimated share is at least ``min_share - error / 2``.

    NULL values are ignored. The sketch tracks enough items to err by less than
    half of ``error`` times n.
    """
    tracked = 1 << math.ceil(math.log2(8 / error))
    found = values.where(F.col(column).isNotNull()).agg(
        F.count("*").alias("n"), F.expr(f"approx_top_k(`{column}`, {math.ceil(1 / (min_share - error))}, {tracked})").alias("top"))
    out = found.select("n", F.explode("top").alias("top")).select(
        F.col("top.item").alias("value"), F.col("top.count").cast("double").alias("est_count"), "n")
    return out.withColumn("est_share", F.col("est_count") / F.col("n")).where(
        F.col("est_share") >= min_share - error / 2).select("value", "est_count", "est_share", "n")
