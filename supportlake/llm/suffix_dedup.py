"""Remove every byte that lies in a repeated string of 200 bytes, with suffix arrays built in shards.

Equal strings have to meet in one suffix array, wherever in the corpus they are.
So each 200-byte window is assigned to the smallest hash among its 50-byte
substrings, its *anchor*: equal windows have equal anchors. Neighbouring windows
mostly share an anchor and travel together as one *block*, about 1.4 times as
long as a window. Only blocks whose anchor occurs more than once matter, and
blocks with the same content enter the array once, with their number of copies.
Each shard is sorted by induction, and a window is a repeat where its common
prefix with a neighbour reaches 200 bytes or its block has copies. Blocks that
only have copies, and no other block with their anchor, need no sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import run_dir
from .arrays import Hashed, mix, pieces
from .suffix_array import common_prefixes, suffix_array

WINDOW = 200
_GRAM = 50
#: Bytes of blocks in one suffix array; an anchor with more has a larger one of its own.
_SHARD = 1 << 18


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    up = np.minimum.accumulate(rows, axis=1).ravel()
    down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n - width + 1], up[width - 1:n])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block: its text's hash, anchor, content hash, first byte, number of windows, and 2 if its anchor recurs in it."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for first, offsets, data in pieces(batch.column(1)):
            count = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
            if not count.any():
                continue
            after = np.cumsum(count)
            starts = np.repeat(offsets[:-1] - (after - count), count) + np.arange(after[-1])
            hashed = Hashed(data)
            at = np.arange(len(data) - _GRAM + 1)
            grams = mix(hashed.between(at, at + _GRAM))
            least = _least(grams, WINDOW - _GRAM + 1)
            chosen = np.flatnonzero(~_least(~np.pad(least, WINDOW - _GRAM), WINDOW - _GRAM + 1) == grams)
            chosen = chosen[np.argsort(grams[chosen], kind="stable")]
            twice = grams[chosen[1:]][(np.diff(grams[chosen]) == 0) & (np.diff(chosen) < WINDOW)]  # a text that repeats itself
            anchors = least[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
            head = np.flatnonzero(new)
            windows = np.diff(np.append(head, len(starts)))
            begin = starts[head]
            text = np.searchsorted(offsets, begin, "right") - 1
            content = mix(hashed.between(begin, begin + windows + WINDOW - 1) + windows.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first + text]), pa.array(anchors[head].view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array((begin - offsets[text]).astype(np.int64)), pa.array(windows.astype(np.int32)),
                 pa.array(1 + np.isin(anchors[head], twice))],
                ["text_hash", "anchor", "content", "begin", "windows", "times"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the blocks listed beside each text."""
    for batch in batches:
        for text, listed in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
            text = text.as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([b["anchor"] for b in listed]), pa.array([b["content"] for b in listed]), pa.array([b["copies"] for b in listed]),
                 pa.array([text[b["begin"]:b["begin"] + b["windows"] + WINDOW - 1] for b in listed], pa.binary())],
                ["anchor", "content", "copies", "bytes"])


def repeated_windows(blocks: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(block, first, end): runs of windows that occur elsewhere in the blocks, or whose block has copies."""
    sizes = np.array([len(b) for b in blocks]) + 1
    begin = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\0".join(blocks) + b"\0\0", np.uint8).astype(np.int64) + 2
    text[begin + sizes - 1] = 1  # between blocks; no byte has this value
    text[-1] = 0
    before, length = common_prefixes(text, suffix_array(text))
    hit = np.flatnonzero(length >= WINDOW)
    found = np.zeros(len(text), bool)
    found[hit] = found[before[hit]] = True
    inside = np.repeat(sizes - WINDOW, sizes)
    offset = np.arange(len(text) - 1) - np.repeat(begin, sizes)
    found = (found[:-1] | np.repeat(copies > 1, sizes)) & (offset < inside)
    edge = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
    first, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    block = np.searchsorted(begin, first, "right") - 1
    return block, first - begin[block], end - begin[block]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over blocks that come sorted by anchor; an anchor's blocks stay together."""
    def result(rows: list[tuple]) -> pa.RecordBatch:
        block, first, end = repeated_windows([r[3] for r in rows], np.array([r[2] for r in rows]))
        anchor, content = np.array([r[:2] for r in rows], np.int64)[block].T if len(block) else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))],
                                          ["anchor", "content", "first", "end"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > _SHARD and row[0] != held[-1][0]:
                yield result(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield result(held)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated bytes."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, runs in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
            text, out, at, n = text.as_py() or b"", [], 0, 0
            for first, end in sorted((r["first"], r["end"]) for r in runs or ()):
                if first > at or not n:
                    n += 1
                    out.append(text[at:first])
                at = max(at, end)
            out.append(text[at:])
            kept.append(b"".join(out))
            removed.append(len(text) - len(kept[-1]))
            spans.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, kept, n_removed, n_spans) for each row: the bytes left, how many went, and in how many runs.

    A byte goes if a string of 200 bytes around it also starts anywhere else in
    the table, in the same text included. Matches never cross texts. Texts are
    UTF-8 bytes, so ``kept`` is binary: a cut may split a character. Null texts
    count as empty; texts under 200 bytes stay whole. Null and repeated ids do
    no harm: each row is a text of its own. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    out = run_dir(spark, "suffix-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    blocks = docs.select("text_hash", "text").mapInArrow(_blocks, "text_hash long, anchor long, content long, begin long, windows int, times long")
    repeated = blocks.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    repeated = stored(blocks.join(repeated, "anchor").groupBy("text_hash", "anchor", "content", "begin", "windows").agg(F.count("*").alias("copies")), "blocks")
    contents = repeated.groupBy("anchor", "content").agg(F.sum("copies").alias("copies"), F.min(F.struct("text_hash", "begin", "windows")).alias("at"))
    contents = contents.join(contents.groupBy("anchor").agg(F.count("*").alias("kinds")), "anchor")
    copied = (F.col("kinds") == 1) & (F.col("copies") > 1)  # nothing to compare: every window is a repeat
    listed = contents.where(~copied).groupBy("at.text_hash").agg(
        F.collect_list(F.struct("anchor", "content", "copies", "at.begin", "at.windows")).alias("blocks"))
    texts = docs.groupBy("text_hash").agg(F.first("text").alias("text"))
    cut = texts.join(listed, "text_hash").select("text", "blocks").mapInArrow(_cut, "anchor long, content long, copies long, bytes binary")
    shards = cut.repartition("anchor").sortWithinPartitions("anchor")
    whole = contents.where(copied).select("anchor", "content", F.lit(0).alias("first"), F.col("at.windows").alias("end"))
    found = stored(shards.mapInArrow(_searched, "anchor long, content long, first int, end int").unionByName(whole), "found")
    begin = F.col("begin")
    runs = (repeated.join(found, ["anchor", "content"]).groupBy("text_hash")
                    .agg(F.collect_list(F.struct((begin + F.col("first")).alias("first"), (begin + F.col("end") + WINDOW - 1).alias("end"))).alias("runs")))
    return docs.join(runs, "text_hash", "left").select("doc_id", "text", "runs").mapInArrow(
        _kept, "doc_id long, kept binary, n_removed long, n_spans long")
