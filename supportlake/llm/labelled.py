"""Labelled documents for training: a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str | Column, folds: int) -> Column:
    """A number from 0 to ``folds`` - 1 that depends on the id only; a null id counts as an empty text."""
    c = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(F.coalesce(c.cast("string"), F.lit(""))) % folds


def one_label(labels: DataFrame, label: str, allowed: Column) -> DataFrame:
    """(doc_id, label) of the ids that meet ``allowed``; of contradicting labels the larger one counts."""
    return (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().where(allowed)
                  .groupBy("doc_id").agg(F.max("label").alias("label")))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, rows: int | None) -> DataFrame:
    """(doc_id, text, lang, label) of at most ``rows`` labelled documents, chosen by a hash of the id; of all if ``rows`` is None.

    ``allowed`` is a condition on doc_id. Rows without an id or a label are left
    out; of contradicting labels the larger one counts.
    """
    chosen = one_label(labels, label, allowed)
    if rows is not None:
        chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"))
    return own.join(chosen, "doc_id")
