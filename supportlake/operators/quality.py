"""Data-quality operators. Each returns the offending rows; an empty result passes.

Every check folds its work into one aggregate or anti-join per table, so a
table is scanned once per check however many columns it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(models: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(model, column_name, key_value, occurrences) for non-NULL keys seen more than once."""
    parts = [df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("key_value"))
               .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
               .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "key_value", "occurrences")
             for model, df, col in models]
    return _union(parts)


def null_counts(models: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """(model, column_name, null_rows) for required columns holding NULLs."""
    parts = []
    for model, df, cols in models:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in cols])).alias("x"))
        parts.append(long.select(F.lit(model).alias("model"), "x.column_name", "x.null_rows")
                         .where(F.col("null_rows") > 0))
    return _union(parts)


def unaccepted_values(checks: Sequence[tuple[str, DataFrame, str, Sequence[str]]]) -> DataFrame:
    """(model, column_name, bad_value, bad_rows) for non-NULL values outside the accepted list."""
    parts = [df.where(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
               .groupBy(F.col(col).cast("string").alias("bad_value")).agg(F.count(F.lit(1)).alias("bad_rows"))
               .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "bad_value", "bad_rows")
             for model, df, col, accepted in checks]
    return _union(parts)


def values_outside(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """(col, bad_rows) per distinct value outside ``allowed``, NULL counting as a violation."""
    return (df.where(F.col(col).isNull() | ~F.col(col).isin(*allowed))
              .groupBy(col).agg(F.count(F.lit(1)).alias("bad_rows")))


def out_of_range(checks: Sequence[tuple[str, DataFrame, str, str, float | None, float | None, str]]) -> DataFrame:
    """(model, column_name, <key>, value, severity) per row whose value lies outside [lo, hi].

    Each check is (model, df, key, column, lo, hi, severity); a None bound is
    open and NULL values are skipped.
    """
    parts = []
    for model, df, key, col, lo, hi, severity in checks:
        v = F.col(col)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (v < F.lit(lo))
        if hi is not None:
            bad = bad | (v > F.lit(hi))
        parts.append(df.where(v.isNotNull() & bad).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.col(key),
            v.cast("double").alias("value"), F.lit(severity).alias("severity")))
    return _union(parts)


def coverage_shortfall(df: DataFrame, predicate: Column, min_pct: float = 90.0) -> DataFrame:
    """One row (total, matched, pct) when the share of rows matching ``predicate`` is below ``min_pct``.

    The percentage is rounded half-up to one decimal before the comparison,
    with exact integer arithmetic; an empty table is reported with NULL pct.
    """
    agg = df.agg(F.count(F.lit(1)).cast("long").alias("total"), F.count_if(predicate).cast("long").alias("matched"))
    tenths = F.floor((F.col("matched") * 2000 + F.col("total")) / (F.col("total") * 2))
    pct = F.when(F.col("total") > 0, tenths / F.lit(10.0))
    return agg.select("total", "matched", pct.alias("pct")).where(F.col("pct").isNull() | (F.col("pct") < min_pct))


def count_mismatch(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """One row (left count, right count, delta = right - left) when the counts differ."""
    a = left.agg(F.count(F.lit(1)).cast("long").alias(left_name), F.lit(1).alias("_c"))
    b = right.agg(F.count(F.lit(1)).cast("long").alias(right_name), F.lit(1).alias("_c"))
    both = a.join(b, "_c").drop("_c")
    return both.withColumn("delta", F.col(right_name) - F.col(left_name)).where(F.col("delta") != 0)


def dangling_references(relations: Sequence[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """(relation, child_key, missing_value) for non-NULL references with no parent row.

    Each relation is (name, child, child_key, child_column, parent, parent_key).
    """
    parts = []
    for name, child, child_key, col, parent, parent_key in relations:
        refs = child.where(F.col(col).isNotNull()).select(F.col(child_key).alias("child_key"),
                                                          F.col(col).alias("missing_value"))
        keys = parent.select(F.col(parent_key).alias("missing_value")).where(F.col("missing_value").isNotNull())
        parts.append(refs.join(keys, "missing_value", "left_anti")
                         .select(F.lit(name).alias("relation"), "child_key", "missing_value"))
    return _union(parts)


def overlong_values(tables: Sequence[tuple[str, DataFrame, dict[str, int]]]) -> DataFrame:
    """(table_name, column_name, row_key, length) for text longer than its declared limit.

    ``row_key`` is the row's first column as text; repeated identical rows count once.
    """
    parts = []
    for table, df, limits in tables:
        key = F.col(df.columns[0]).cast("string")
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).cast("int").alias("length"),
                                   F.lit(n).alias("limit")) for c, n in limits.items()])
        long = (df.select(key.alias("row_key"), F.explode(cells).alias("x"))
                  .where(F.col("x.length") > F.col("x.limit"))
                  .select(F.lit(table).alias("table_name"), "x.column_name", "row_key", "x.length")
                  .distinct())
        parts.append(long)
    return _union(parts)
