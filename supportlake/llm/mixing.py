"""Mix sources to target sizes, by fitting subsets of documents to each source's budget.

A source whose target exceeds its size is taken whole, once or twice. What is
left of the budget is met by a subset: documents are counted by their exact
number of words, each length gives the same share of its documents, and
bounded-knapsack dynamic programming over the remaining counts closes the gap,
to the word where the lengths allow it. Within a length a seeded hash decides
which documents are taken, so reruns agree and nothing depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents of one source and length are ranked in this many slices, so that none is one task's work.
_SLICES = 256
#: Words that dynamic programming fits at most; more is first taken from the longest lengths down.
_FIT = 1 << 16


def fit_lengths(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as close below ``budget`` as possible."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    order = [i for i in np.argsort(-sizes) if sizes[i] > 0]
    for i in order:
        if left > _FIT:
            n = min(int(counts[i] - taken[i]), (left - _FIT // 2) // int(sizes[i]))
            taken[i] += max(n, 0)
            left -= max(n, 0) * int(sizes[i])
    reached, steps, within = 1, [], (1 << left + 1) - 1
    for i in order:
        spare, part = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while spare and not reached >> left & 1:
            part = min(part, spare)
            steps.append((reached, i, part))
            reached |= reached << part * int(sizes[i]) & within
            spare, part = spare - part, part * 2
    at = reached.bit_length() - 1
    for before, i, part in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(sizes[i])
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size", ignore_index=True)
    chosen = fit_lengths(rows["size"].to_numpy(), rows["n"].to_numpy(), int(rows["budget"].iloc[0]))
    return rows[["place", "size"]].assign(chosen=chosen)


def mix_to_targets(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                   seed: int = 17, source_column: str = "source", text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``docs`` with words, source_words, source_target and repeats (how often the mix takes the document).

    Words are runs other than space and the characters 9 to 13; a null text has
    none. Sources in order of code points, null last, have the given weights in
    turn and share ``share`` times all words. No target exceeds ``most`` times
    the words of its source; what is over goes to the others by weight. Rows
    with equal or null ids are separate documents, told apart by their texts. Columns that have one of the
    four new names are replaced; names that begin with two underscores are reserved.
    """
    new = ["words", "source_words", "source_target", "repeats"]
    docs = docs.drop(*new)
    columns = docs.columns
    docs = docs.withColumn("words", F.coalesce(F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    mark = F.xxhash64(F.lit(seed), F.col(id_column), text)
    docs = docs.withColumn("__mark", mark).withColumn("__slice", F.pmod("__mark", F.lit(_SLICES)).cast("int")).withColumn("__source", F.col(source_column))
    counted = docs.groupBy(F.col("__source").alias("_source"), F.col("words").alias("size"), F.col("__slice").alias("slice")).agg(F.count("*").alias("n"))

    sizes = counted.groupBy("_source").agg(F.sum(F.col("size") * F.col("n")).alias("source_words"))
    everything = Window.partitionBy(F.lit(1))  # a row for each source
    ranked = sizes.withColumn("place", F.row_number().over(everything.orderBy(F.col("_source").asc_nulls_last())).cast("long"))
    ranked = ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")))
    # The level that sources without a full target share: with sources in the order in which they fill up, it is the largest of these.
    filling = everything.orderBy(F.col("source_words") / F.col("weight"), "place")
    full_before = F.coalesce(F.sum(F.col("source_words") * most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_words").over(everything) * share - full_before) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    targets = ranked.withColumn("source_target", F.least(F.col("source_words") * float(most), F.col("level") * F.col("weight")))
    targets = targets.withColumn("whole", F.when(F.col("source_words") > 0, F.floor(F.col("source_target") / F.col("source_words"))).otherwise(0))
    targets = targets.withColumn("budget", F.round(F.col("source_target") - F.col("whole") * F.col("source_words")).cast("long"))
    targets = targets.select("_source", "place", "source_words", "source_target", "whole", "budget")

    placed = counted.join(targets, counted["_source"].eqNullSafe(targets["_source"])).select("place", "size", "slice", "n", "budget")
    chosen = placed.groupBy("place", "size").agg(F.sum("n").alias("n"), F.first("budget").alias("budget")).groupBy("place").applyInPandas(
        _fit_source, "place long, size long, chosen long")
    earlier = Window.partitionBy("place", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    quota = (placed.join(chosen, ["place", "size"]).withColumn("quota", F.col("chosen") - F.coalesce(F.sum("n").over(earlier), F.lit(0)))
                   .where("quota > 0").select("place", F.col("size").alias("words"), "slice", "quota"))

    targets = targets.select(F.col("_source").alias("__of"), F.col("place").alias("__place"), "source_words", "source_target", F.col("whole").alias("__whole"))
    quota = quota.toDF("__place", "words", "__slice", "__quota")
    own = docs.join(targets, docs["__source"].eqNullSafe(targets["__of"]))
    rank = F.row_number().over(Window.partitionBy("__place", "words", "__slice").orderBy("__mark", id_column, F.xxhash64(text)))
    own = own.withColumn("__rank", rank).join(quota, ["__place", "words", "__slice"], "left")
    repeats = F.col("__whole") + F.coalesce((F.col("__rank") <= F.col("__quota")).cast("long"), F.lit(0))
    return own.withColumn("repeats", repeats.cast("int")).select(*columns, *new)
