"""Band joins on dates: nearest event within a tolerance, and events near each anchor.

Joining tickets to closes on the partner alone costs tickets x closes per
partner, over very few (and heavily skewed) partner keys. Both operators add a
day bucket ``floor(day / w)`` with ``w = max(tolerance, 1)`` to the equi-join
key and copy each event into its own bucket and both neighbours, so any pair
within the tolerance meets in exactly one bucket. They also work on distinct
(key, day) pairs, or pre-aggregated counts per (key, day), so the number of
rows entering the join is bounded by keys x days, not by the ticket count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import best_per_group



def _bucket(day: Column, width: int) -> Column:
    return F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / F.lit(width)).cast("long")


def _spread(events: DataFrame, day_col: str, width: int) -> DataFrame:
    b = _bucket(F.col(day_col), width)
    return events.withColumn("_b", F.explode(F.array(b - 1, b, b + 1)))


def nearest_event(anchors: DataFrame, by: Sequence[str], day: str, events: DataFrame,
                  event_day: str, event_id: str, payload: Sequence[str],
                  tolerance_days: int = 30, distance_col: str = "days_to_event") -> DataFrame:
    """For each distinct (``by``, ``day``) of ``anchors``, the nearest event of the same ``by``.

    ``distance_col`` = event day minus anchor day, positive when the event lies
    ahead; only events with ``|distance| <= tolerance_days`` qualify. Ties go to
    the earlier event day, then the lowest ``event_id``. Returns ``by``, ``day``,
    ``distance_col``, ``event_id``, ``event_day`` and ``payload``; anchors
    without a qualifying event have no row.
    """
    width = max(int(tolerance_days), 1)
    keys = (anchors.select(*by, day).where(F.col(day).isNotNull()).distinct()
                   .withColumn("_b", _bucket(F.col(day), width)))
    ev = _spread(events.where(F.col(event_day).isNotNull()), event_day, width)
    cols = [event_id, event_day] + [p for p in payload if p not in (event_id, event_day)]
    pairs = (keys.join(ev.select(*by, "_b", *cols), [*by, "_b"])
                 .withColumn(distance_col, F.datediff(F.col(event_day), F.col(day)))
                 .where(F.abs(F.col(distance_col)) <= tolerance_days))
    return best_per_group(pairs, [*by, day],
                          [F.abs(F.col(distance_col)), F.col(event_day), F.col(event_id)],
                          [distance_col, *cols])


def counts_near_events(counts: DataFrame, by: Sequence[str], day: str, count_col: str,
                       events: DataFrame, event_day: str, event_id: str,
                       tolerance_days: int = 30) -> DataFrame:
    """Sum ``count_col`` of the (``by``, ``day``) rows within the tolerance of each event.

    ``counts`` holds pre-aggregated counts per (``by``, ``day``). Returns
    ``event_id`` with ``before``, ``on`` and ``after`` sums (anchor day before,
    on, after the event day) for events with at least one pair.
    """
    width = max(int(tolerance_days), 1)
    keyed = counts.withColumn("_b", _bucket(F.col(day), width))
    ev = _spread(events.select(*by, event_id, event_day).where(F.col(event_day).isNotNull()), event_day, width)
    pairs = (ev.join(keyed, [*by, "_b"])
               .withColumn("_d", F.datediff(F.col(event_day), F.col(day)))
               .where(F.abs(F.col("_d")) <= tolerance_days))
    n = F.col(count_col)
    return pairs.groupBy(event_id).agg(
        F.sum(F.when(F.col("_d") > 0, n).otherwise(0)).cast("long").alias("before"),
        F.sum(F.when(F.col("_d") == 0, n).otherwise(0)).cast("long").alias("on"),
        F.sum(F.when(F.col("_d") < 0, n).otherwise(0)).cast("long").alias("after"),
    )
