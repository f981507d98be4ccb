"""Left joins on keys that are often NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` for a text key, with NULL keys spread over all partitions.

    NULL matches nothing, yet a shuffle join would send all rows with a NULL key
    to one partition (unresolved tickets, tickets without a label). They get
    different keys instead, which no text begins with, so they match nothing either.
    """
    spread = F.concat(F.lit("\0"), F.monotonically_increasing_id().cast("string"))
    keyed = left.withColumn("_spread", F.coalesce(F.col(key), spread))
    return keyed.join(right.withColumnRenamed(key, "_spread"), "_spread", "left").drop("_spread")
