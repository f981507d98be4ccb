"""Prepare a text corpus for training, in stages that are stored one after the other.

``STAGES`` lists (name, function). Each function takes (spark, docs, root) and
returns a DataFrame; ``run`` writes each result as Parquet below
``spark.checkpoint.dir`` and reads it again for the next stage, so a lost
executor costs no more than the stage at work. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.config import run_dir
from supportlake.llm import decontaminate, mixing, ngram_join, template_lines, toxicity
from supportlake.llm.labelled import fold


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject at the threshold of their language."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"), fold("doc_id", 5) != 0)
    scored = toxicity.with_toxicity(docs, model, "__toxicity")
    return scored.where(F.col("__toxicity") < toxicity.threshold(model)).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents."""
    return template_lines.drop_template_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; documents without words all stay.

    Rows are told apart by a number of their own, since ids may be null or repeated.
    """
    out = run_dir(spark, "numbered-documents")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(out)
    numbered = spark.read.parquet(out)
    groups = ngram_join.near_duplicate_groups(numbered.select(F.col("__row").alias("doc_id"), "text"))
    rows = numbered.select("__row", F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "__row").alias("order"))
    kept = (groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows, "__row")
                  .groupBy("component_id").agg(F.min("order").alias("first")).select("first.__row"))
    return numbered.join(kept, "__row", "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with ``repeats``: how often it takes each of them."""
    return mixing.mix_to_targets(docs).where("repeats > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs, out = spark.read.parquet(f"{root}/documents.parquet"), run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
