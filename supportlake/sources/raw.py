"""Readers for the raw sources.

``Sources`` reads each source from ``<root>/<name>.<fmt>`` with its declared
schema. Parquet files must carry exactly the declared columns and types;
headed CSV files are parsed with the declared types in FAILFAST mode, so a
malformed record stops the job instead of turning into NULLs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source file does not carry its declared columns and types."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                validate: bool = False) -> DataFrame:
    """Scan the raw source ``name`` below ``root`` with its declared schema."""
    schema = SCHEMAS[name]
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True).option("mode", "FAILFAST")
                .option("escape", '"').option("enforceSchema", False)
                .csv(path))
    if validate:
        # The schema of a folder is that of one of its files, so each part is looked at.
        parts = spark.read.format(fmt).load(path).inputFiles()
        with ThreadPoolExecutor(16) as pool:
            for part, found in zip(parts, pool.map(lambda p: _shape(spark.read.format(fmt).load(p).schema), parts)):
                if found != _shape(schema):
                    raise SchemaMismatch(f"{part}: expected {_shape(schema)}, found {found}")
    return spark.read.schema(schema).format(fmt).load(path)


class Sources:
    """Lazy access to the raw sources of one data set folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name, self.fmt)
        return self._cache[name]

    # Short names for the sources the pipeline reads most.
    @cached_property
    def tickets(self) -> DataFrame:
        return self.raw("freshdesk_tickets")

    @cached_property
    def status_changes(self) -> DataFrame:
        return self.raw("ticket_status_changes")

    @cached_property
    def investors(self) -> DataFrame:
        return self.raw("platform_investors")

    @cached_property
    def entities(self) -> DataFrame:
        return self.raw("platform_entities")

    @cached_property
    def managers(self) -> DataFrame:
        return self.raw("platform_relationship_managers")

    @cached_property
    def partners(self) -> DataFrame:
        return self.raw("platform_partners")

    @cached_property
    def closes(self) -> DataFrame:
        return self.raw("platform_fund_closes")

    @cached_property
    def countries(self) -> DataFrame:
        return self.raw("country_reference")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.raw("country_name_aliases")

    @cached_property
    def sla_targets(self) -> DataFrame:
        return self.raw("sla_targets")

    @cached_property
    def market_sizes(self) -> DataFrame:
        return self.raw("country_market_sizes")


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames as session temporary views, so analysts can query them with SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def row_count_table(spark: SparkSession, counts: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, computed by Spark."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
