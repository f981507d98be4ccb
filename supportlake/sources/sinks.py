"""Keyed Parquet tables with idempotent delete-and-insert by key.

Plain Parquet has no DELETE or MERGE, so the rows of a keyed table lie in *key
buckets* that never change for a key: ``floor(key / width)`` for integer keys. A
delete-and-insert adds a part with the new rows to their buckets. What stays of a
bucket is written anew only if stored rows go from it, or once it has many parts.

Files are never changed once written. Each write puts its buckets into a new
folder and then, as its last step, adds a numbered note to ``_versions`` that names
the folders of every bucket and the columns. Readers follow the last complete note:

* a stop at any moment leaves the last version as it was, the first write included;
* a reader is not disturbed by a load that runs at the same time;
* of two writers that began with the same version, the second fails instead of
  undoing the first, and can simply run again;
* a table without rows still has its columns.

Buckets that no version needs any more can be deleted by whoever keeps the
storage; ``unused_folders`` lists them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..config import list_names, read_text, remove_own_dir, run_dir, write_text
from ..operators.bitmaps import bitmaps, having, in_range, is_marked

BUCKET_COLUMN = "key_bucket"
DEFAULT_BUCKET_WIDTH = 1_000_000
MOST_PARTS = 16
#: Keys of a bucket are dealt into this many slots, each of which one task writes.
SLOTS = 16


def key_bucket(key: str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    return F.floor(F.col(key) / F.lit(width)).cast("long")


def _last_version(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    """(number for the next version, last complete note or None)."""
    numbers = sorted((int(name) for name in list_names(spark, f"{path}/_versions") if name.isdigit()), reverse=True)
    for number in numbers:
        try:
            return numbers[0] + 1, json.loads(read_text(spark, f"{path}/_versions/{number:012}") or "")
        except ValueError:  # its writer was stopped
            continue
    return (numbers[0] + 1 if numbers else 0), None


def _commit(spark: SparkSession, path: str, number: int, schema: StructType, buckets: dict[str, list[str]]) -> None:
    columns = StructType([f for f in schema.fields if f.name != BUCKET_COLUMN])
    write_text(spark, f"{path}/_versions/{number:012}", json.dumps({"columns": columns.jsonValue(), "buckets": buckets}), replace=False)


def _write_buckets(spark: SparkSession, df: DataFrame, path: str, number: int, sort_by: list[str],
                   distinct: bool = False) -> dict[str, list[str]]:
    """Write rows with a bucket column into a new folder; returns each bucket's folder below ``path``.

    With ``distinct``, ``sort_by`` is the key, and one row of each key is written.
    Ranges of keys keep equal keys together, so this takes no shuffle of its own.
    """
    order = [BUCKET_COLUMN, *sort_by]
    dealt = df.repartitionByRange(*order).dropDuplicates(order) if distinct else df.hint("rebalance", BUCKET_COLUMN)
    return _write_dealt(spark, dealt.select(*df.columns), path, number, order)


def _write_dealt(spark: SparkSession, dealt: DataFrame, path: str, number: int, order: list[str]) -> dict[str, list[str]]:
    """Write rows that already lie with others of their bucket; returns each bucket's folder below ``path``."""
    own = run_dir(spark, "rows").rsplit("-", 1)[1]
    folder = f"rows-{number:012}-{own}"
    (dealt.sortWithinPartitions(*order)
          .write.option("compression", "zstd").partitionBy(BUCKET_COLUMN).parquet(f"{path}/{folder}"))
    prefix = f"{BUCKET_COLUMN}="
    return {name[len(prefix):]: [f"{folder}/{name}"] for name in list_names(spark, f"{path}/{folder}") if name.startswith(prefix)}


def _met(df: DataFrame, key: str, width: int, more: DataFrame | None) -> DataFrame:
    """One row of ``df`` for each key, with the columns of ``more`` for that key, and with its bucket.

    All come to the task that writes the key's slot, so that this join, the removal of
    copies and the sorting into buckets take a single shuffle together.
    """
    kinds = {"_row": df.schema} | ({} if more is None else {"_more": StructType([f for f in more.schema.fields if f.name != key])})

    def side(rows: DataFrame, own: str) -> DataFrame:
        columns = [F.struct(*kind.names).alias(name) if name == own else F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()]
        return rows.select(key_bucket(key, max(width // SLOTS, 1)).alias("_slot"), F.col(key).alias("_key"), *columns)

    rows = side(df, "_row") if more is None else side(df, "_row").unionByName(side(more, "_more"))
    met = (rows.repartition("_slot").groupBy("_slot", "_key").agg(*[F.first(name, ignorenulls=True).alias(name) for name in kinds])
               .where(F.col("_row").isNotNull()))
    return met.select(*[f"{name}.*" for name in kinds]).withColumn(BUCKET_COLUMN, key_bucket(key, width))


def _parts(note: dict) -> dict[str, list[str]]:
    """The folders of each bucket; notes of older tables name a single one."""
    return {bucket: [found] if isinstance(found, str) else found for bucket, found in note["buckets"].items()}


def _read(spark: SparkSession, path: str, note: dict, buckets: list[str] | None = None) -> DataFrame:
    schema = StructType.fromJson(note["columns"])
    folders = [f"{path}/{folder}" for bucket, parts in _parts(note).items() if buckets is None or bucket in buckets for folder in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, key: str | list[str], width: int = DEFAULT_BUCKET_WIDTH,
                sort_by: list[str] | None = None, bucket: Column | None = None) -> None:
    """Write ``df`` as a keyed table in full, replacing whatever ``path`` held. For ``key`` and ``bucket`` see ``upsert``."""
    spark, path = df.sparkSession, path.rstrip("/")
    number, _ = _last_version(spark, path)
    keys = [key] if isinstance(key, str) else list(key)
    out = df.withColumn(BUCKET_COLUMN, bucket.cast("long") if bucket is not None else key_bucket(keys[0], width))
    _commit(spark, path, number, df.schema, _write_buckets(spark, out, path, number, sort_by or keys))


def write_joined(df: DataFrame, path: str, key: str, more: DataFrame | None = None, columns: Sequence[str] | None = None,
                 width: int = DEFAULT_BUCKET_WIDTH, sort_by: list[str] | None = None) -> None:
    """``write_table`` of ``df`` with the further columns of ``more`` for its integer ``key``, in a single shuffle.

    Rows of ``df`` with equal keys must be copies; one of them is written. Keys that only
    ``more`` has are left out. ``columns`` may give the order of the stored columns.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    number, _ = _last_version(spark, path)
    out = _met(df, key, width, more)
    out = out if columns is None else out.select(*columns, BUCKET_COLUMN)
    _commit(spark, path, number, out.schema, _write_dealt(spark, out, path, number, [BUCKET_COLUMN, *(sort_by or [key])]))


def clear_columns(spark: SparkSession, path: str, keys: DataFrame, columns: Sequence[str], width: int = DEFAULT_BUCKET_WIDTH) -> None:
    """Set some columns to NULL in the stored rows whose integer key occurs in ``keys``, its only column.

    The keys become bitmaps, one bit for each key of a range. Those are small enough to
    be sent to the stored rows, which are thus written anew where they lie, without a
    shuffle. Buckets without such a key stay as they are, and without any such key
    there is no new version.
    """
    path, key = path.rstrip("/"), keys.columns[0]
    number, note = _last_version(spark, path)
    if note is None:
        return
    marked = run_dir(spark, "cleared-keys")
    bitmaps(keys, F.col(key), key_bucket(key, width).alias("_bucket")).write.parquet(marked)
    marks = spark.read.parquet(marked)
    touched = {"__HIVE_DEFAULT_PARTITION__" if r[0] is None else str(r[0]) for r in marks.select("_bucket").distinct().collect()}
    if touched:
        stored = _read(spark, path, note, sorted(touched)).withColumn(BUCKET_COLUMN, key_bucket(key, width))
        rows = stored.join(marks, F.col(BUCKET_COLUMN).eqNullSafe(F.col("_bucket")) & in_range(F.col(key)), "left")
        cleared = rows.select(*[F.when(~is_marked(F.col(key)), F.col(c)).alias(c) if c in columns else F.col(c) for c in stored.columns])
        kept = {name: folders for name, folders in _parts(note).items() if name not in touched}
        _commit(spark, path, number, stored.schema, kept | _write_dealt(spark, cleared, path, number, [BUCKET_COLUMN, key]))
    remove_own_dir(spark, marked)


def table_exists(spark: SparkSession, path: str) -> bool:
    return _last_version(spark, path.rstrip("/"))[1] is not None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version of a keyed table. It stays readable while later versions are written."""
    path = path.rstrip("/")
    _, note = _last_version(spark, path)
    if note is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return _read(spark, path, note)


def read_keys(spark: SparkSession, path: str, key: str, keys: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The stored rows whose integer ``key`` occurs in ``keys``; only their buckets are read. No rows if there is no table."""
    _, note = _last_version(spark, path.rstrip("/"))
    if note is None:
        return spark.createDataFrame([], keys.schema)
    touched = [str(r[0]) for r in keys.select(key_bucket(key, width)).distinct().collect()]
    return _read(spark, path.rstrip("/"), note, touched).join(keys.select(key), key, "left_semi")


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of rows below ``path`` that the last version does not read."""
    path = path.rstrip("/")
    _, note = _last_version(spark, path)
    used = {folder for parts in _parts(note).values() for folder in parts} if note else set()
    folders = [name for name in list_names(spark, path) if name.startswith("rows-")]
    return [f"{path}/{folder}/{name}" for folder in folders for name in list_names(spark, f"{path}/{folder}")
            if name.startswith(BUCKET_COLUMN) and f"{folder}/{name}" not in used]


def upsert(spark: SparkSession, batch: DataFrame, path: str, key: str | list[str],
           width: int = DEFAULT_BUCKET_WIDTH, bucket: Column | None = None, delete: DataFrame | None = None) -> None:
    """Delete-and-insert ``batch`` into the keyed table at ``path`` by ``key``.

    ``key`` is one integer column (bucketed by ``width``) or several columns
    with an explicit ``bucket`` expression that never changes for a key.
    Key columns may hold NULL, which matches NULL. Repeated keys within the
    batch count once. A missing table is created from the batch.

    Stored rows with a key of the batch go. ``delete`` may name others instead:
    the rows that equal one of its rows in all its columns, from which ``bucket``
    must follow as well.

    With one integer column, the stored rows that stay are written anew where they lie, without a shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    path, by_range = path.rstrip("/"), bucket is None and (delete is None or delete.columns == keys)
    bucket = (bucket if bucket is not None else key_bucket(keys[0], width)).cast("long")
    number, note = _last_version(spark, path)
    written = _write_buckets(spark, batch.withColumn(BUCKET_COLUMN, bucket), path, number, keys, distinct=True)
    if note is None:
        _commit(spark, path, number, batch.schema, written)
        return
    rows = _read(spark, path, {"columns": batch.schema.jsonValue(), "buckets": written}).withColumn(BUCKET_COLUMN, bucket)
    delete = rows.select(*keys, BUCKET_COLUMN) if delete is None else delete.withColumn(BUCKET_COLUMN, bucket)
    def names(buckets: DataFrame) -> set[str]:
        return {"__HIVE_DEFAULT_PARTITION__" if r[0] is None else str(r[0]) for r in buckets.select(BUCKET_COLUMN).distinct().collect()}

    def stored(buckets: set[str], how: str) -> DataFrame:
        """The stored rows of some buckets that stay (left_anti) or go (left_semi)."""
        found = _read(spark, path, note, sorted(buckets)).withColumn(BUCKET_COLUMN, bucket)
        if by_range:
            return having(found, keys[0], delete, holds=how == "left_semi")
        gone = delete.select(*[F.col(c).alias(f"_k_{c}") for c in delete.columns])
        same = F.lit(True)
        for c in delete.columns:
            same = same & found[c].eqNullSafe(gone[f"_k_{c}"])
        return found.join(gone, same, how)

    parts = _parts(note)
    anew = names(stored(set(written) | names(delete), "left_semi"))
    crowded = {name for name in written if len(parts.get(name, [])) >= MOST_PARTS}
    if written or anew:
        kept = {name: folders for name, folders in parts.items() if name not in anew | crowded}
        together = anew | crowded if not by_range else crowded
        if together:
            kept |= _write_buckets(spark, stored(together, "left_anti"), path, number, keys)
        if anew - together:
            kept |= _write_dealt(spark, stored(anew - together, "left_anti"), path, number, [BUCKET_COLUMN, *keys])
        _commit(spark, path, number, batch.schema, kept | {name: kept.get(name, []) + folders for name, folders in written.items()})
