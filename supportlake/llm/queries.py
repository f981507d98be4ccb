"""Corpus queries over whole tables: each takes (spark, root), where root holds <table>.parquet."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, decontaminate, fill_in_middle, licenses, mixing, ngram_join, quality, secrets, spots, suffix_dedup, template_lines, token_alignment, toxicity
from .arrays import joined
from .labelled import fold


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of distinct five-word shingles and the smallest id in its group of near duplicates."""
    return ngram_join.near_duplicate_groups(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of all sources to 1.5 times the corpus: how many words of each document it takes, repeats included."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_to_targets(docs)
    return mixed.select("doc_id", F.col("words").alias("size"), F.col("source_words").alias("source_size"),
                        F.col("source_target").alias("target"), (F.col("words") * F.col("repeats")).alias("taken"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document; a quarter of all ids never takes part in training."""
    docs = _table(spark, root, "documents")
    model = quality.fit_quality(docs, _table(spark, root, "labels"), fold("doc_id", 4) != 2)
    return quality.score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of secrets found by form, their digest, and the spans of all secrets in each document."""
    found = secrets.scan_secrets(_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(text(base), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere in the corpus."""
    found = suffix_dedup.remove_repeats(_table(spark, root, "documents"))
    return found.select("doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, and whether it reaches the threshold of the document's language.

    A fifth of all ids never takes part in training.
    """
    docs = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels"), fold("doc_id", 5) != 0)
    return toxicity.with_toxicity(docs.select("doc_id", "lang", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= toxicity.threshold(model)).alias("rejected"))


def documents_without_template_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    return template_lines.drop_template_lines(_table(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose second half is taken from the next document.

    The likeness to the edited copy and to the next document shows how a fingerprint responds to edits.
    """
    ordered = spots.with_next(_table(spark, root, "documents"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 64):
                part = batch.slice(first, 64)
                texts, following = part.column(1).to_pylist(), part.column(2).to_pylist()
                edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, following)]
                own, changed, after = (list(spots.signature_sets(*joined(t.encode() for t in x))) for x in (texts, edited, following))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(edited, pa.string()),
                     *(pa.array([s.tobytes().hex() for s in x], pa.string()) for x in (own, changed)),
                     *(pa.array([spots.likeness(a, b) for a, b in zip(own, x)], pa.float64()) for x in (changed, after))],
                    ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    out = ordered.mapInArrow(run, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return out.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, and how much of it."""
    return decontaminate.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence that each document is, and those that it or one of its lines names."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def middle_filling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document cut for training to fill in its middle, and the text restored from that."""
    cut = fill_in_middle.restore(fill_in_middle.transform(_table(spark, root, "documents")))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def byte_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's byte-level tokens and the bytes they decode to; ``tokenizers`` is the folder of the vocabulary."""
    merges = byte_bpe.Merges.read(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, root, "documents"), merges), merges)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How each document's tokens of two vocabularies correspond; ``tokenizers`` is the folder of both vocabularies."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align_tokens(_table(spark, root, "documents"), token_alignment.ByteVocabulary(f"{folder}/byte_bpe_50k.json"),
                                         token_alignment.PieceVocabulary(f"{folder}/piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
