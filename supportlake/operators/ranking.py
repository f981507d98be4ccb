"""Top-1 per group, skew-safe ranks and exact percentiles.

``best_per_group`` keeps the best row of each group as a ``min`` over a struct
whose leading fields are the sort key. That is an ordinary aggregate, so Spark
combines map-side before the shuffle and a group holding a third of all rows
costs no more than any other.

``rank_within_groups`` is a window per group, for groups such as one investor's
tickets.

``exact_percentiles`` needs positions in groups of any size, so it
range-partitions on (group, value) and some random bits: the range partitioner
splits a hot group, and even a hot value, over many tasks. After a sort within each
partition, ``monotonically_increasing_id`` numbers rows consecutively within a
partition (partition index in the upper 31 bits), a small per-(partition,
group) table gives each partition's offset within its group, and the position
of a row is its offset plus its distance from the first row of its partition.
The tagged rows are checkpointed so that the ids stay fixed while they are
read twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import shared_dir

_LOCAL_BITS = 33


def latest_first(ts: str | Column) -> list[Column]:
    """Ascending sort keys that put NULL first, then the latest timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return [c.isNotNull(), F.timestamp_diff("MICROSECOND", c, epoch)]


def best_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                   payload: Sequence[str], name: str = "_best") -> DataFrame:
    """One row per ``by`` group: the ``payload`` of the row with the smallest ``order``.

    ``order`` must end in a unique column for a deterministic result.
    Returns ``by`` and the payload columns.
    """
    keys = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = df.groupBy(*by).agg(F.min(F.struct(*keys, *[F.col(p) for p in payload])).alias(name))
    return best.select(*by, *[F.col(f"{name}.{p}").alias(p) for p in payload])


def _tag_sorted(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    sorted_rows = df.repartitionByRange(*[F.col(b) for b in by], *order, F.rand(11)).sortWithinPartitions(
        *[F.col(b) for b in by], *order)
    tagged = sorted_rows.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    return tagged.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))


def _segments(tagged: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per (partition, group): first id, row count, and rows of the group in earlier partitions."""
    seg = tagged.groupBy("_pid", *by).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    return (seg.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_total", F.sum("_n").over(whole)))


def rank_within_groups(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                       name: str = "rank", size_name: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based row number within each ``by`` group by ``order``.

    ``order`` must end in a unique column. NULL group values form groups of
    their own. With ``size_name``, also add the group's row count.
    """
    w = Window.partitionBy(*by)
    extra = [F.count(F.lit(1)).over(w).cast("long").alias(size_name)] if size_name else []
    return df.select(*df.columns, F.row_number().over(w.orderBy(*order)).cast("long").alias(name), *extra)


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str,
                      quantiles: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact percentiles of ``value`` per ``by`` group, interpolating linearly.

    Percentile q is the value at position q x (n - 1) of the sorted non-NULL
    values, counted from 0, interpolated between the two closest ranks.
    Returns ``by``, ``n`` and one column per name; groups with no value have no row.
    """
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    tagged = _tag_sorted(vals, by, [F.col("_v")])
    seg = _segments(tagged, by)
    qs = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(quantiles)])
    want = (seg.select("*", F.explode(qs).alias("_q"))
               .withColumn("_pos", F.col("_q.q") * (F.col("_total") - 1))
               .withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
               .withColumn("_frac", F.col("_pos") - F.col("_lo")))
    ends = []
    for end in ("_lo", "_hi"):
        inside = (F.col(end) >= F.col("_offset")) & (F.col(end) < F.col("_offset") + F.col("_n"))
        ends.append(want.where(inside).select(
            *by, F.col("_q.qi").alias("qi"), F.lit(end).alias("end"), "_frac", "_total",
            (F.col("_first") + F.col(end) - F.col("_offset")).alias("_mid")))
    targets = ends[0].unionByName(ends[1])
    picked = targets.join(tagged.select("_mid", "_v"), "_mid")
    per_q = (picked.groupBy(*[F.col(b) for b in by], "qi", "_frac", "_total")
                   .agg(F.max(F.when(F.col("end") == "_lo", F.col("_v"))).alias("_vlo"),
                        F.max(F.when(F.col("end") == "_hi", F.col("_v"))).alias("_vhi")))
    per_q = per_q.withColumn("_p", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
    out = per_q.groupBy(*by, F.col("_total").alias("n")).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("_p"))).alias(nm) for i, nm in enumerate(names)])
    return out
