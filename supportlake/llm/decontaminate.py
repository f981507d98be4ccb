"""Find benchmark items inside documents, by MinHash over windows of the items' own size.

A short item is a tiny part of a long document, so the two have a low similarity
as wholes. Items are therefore partitioned by size, and for each partition the
documents are cut into windows of twice that size, half of which overlap: an
item that a document contains fills a good part of one window. Item and window
then agree in at least one of 48 minimum hashes, except for a chance below one
in 10,000. Each such pair is verified: the document as a whole must contain 80%
of the item's five-word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import joined, mix, pieces, shingle_hashes, shingle_sets, word_hashes

PERCENT = 80
HASHES = 48
#: Items are sent to every task in blocks of so many; each block is one pass over the documents.
BLOCK = 20_000
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class Items:
    """Shingle sets of some items, and for each size partition and hash the sorted minima."""

    def __init__(self, ids: list[int], texts: list[str]):
        offsets, data = joined(t.encode() for t in texts)
        found = {i: own for i, own in zip(ids, shingle_sets(offsets, data)) if len(own)}
        self.sets = found
        self.parts: list[tuple[int, np.ndarray, np.ndarray]] = []
        sizes = {i: 1 << max(3, (len(own) - 1).bit_length()) for i, own in found.items()}
        for size in sorted(set(sizes.values())):
            own = np.array([i for i in found if sizes[i] == size])
            least = np.array([[(found[i] * f).min() for i in own] for f in _FACTORS])
            order = np.argsort(least, axis=1)
            self.parts.append((size, np.take_along_axis(least, order, 1), own[order]))


def _items_in(items: Items, offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(text, item, containment) for the texts of a piece."""
    hashes, bounds = shingle_hashes(*word_hashes(offsets, data))
    if not len(hashes) or not items.parts:
        return
    count = np.diff(bounds)
    pairs: set[tuple[int, int]] = set()
    layouts = []
    for size, least, ids in items.parts:
        blocks = -(-count // size)
        after = np.cumsum(blocks)
        text = np.repeat(np.arange(len(count)), blocks)
        starts = bounds[:-1][text] + size * (np.arange(after[-1]) - (after - blocks)[text])
        layouts.append((starts, text, np.append(text[1:] == text[:-1], False), least, ids))
    scaled = np.empty_like(hashes)
    for j, factor in enumerate(_FACTORS):
        np.multiply(hashes, factor, out=scaled)
        for starts, text, joins, least, ids in layouts:
            window = np.minimum.reduceat(scaled, starts)
            window[:-1] = np.where(joins[:-1], np.minimum(window[:-1], window[1:]), window[:-1])
            low = window <= least[j, -1]
            own, text_of = window[low], text[low]
            at, end = np.searchsorted(least[j], own), np.searchsorted(least[j], own, "right")
            for k in np.flatnonzero(end > at):
                pairs.update((int(text_of[k]), int(i)) for i in ids[j, at[k]:end[k]])
    sets: dict[int, np.ndarray] = {}
    for text, item in sorted(pairs):
        if text not in sets:
            sets[text] = np.unique(hashes[bounds[text]:bounds[text + 1]])
        wanted = items.sets[item]
        both = int(np.isin(wanted, sets[text], assume_unique=True).sum())
        if both * 100 >= PERCENT * len(wanted):
            yield text, item, both / len(wanted)


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    ids, texts = [], []
    for row in benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).dropna().dropDuplicates().toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        if len(ids) == BLOCK:
            yield Items(ids, texts)
            ids, texts = [], []
    if ids:
        yield Items(ids, texts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item to 80% or more.

    Each row is judged by its own text, so repeated and null ids don't matter. All columns stay.
    """
    at = docs.columns.index("text")
    for items in _blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = [first + text for first, offsets, data in pieces(batch.column(at)) for text, _, _ in _items_in(sent.value, offsets, data)]
                clean = np.ones(len(batch), bool)
                clean[leaks] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment) for each item that a document contains to 80% or more.

    Items and texts of one to four words have one shingle, the whole sequence,
    so a very short item is found only in a text that is equal to it. Empty and
    null items and texts match nothing; items and documents without an id are
    left out. Repeated documents have equal rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    schema = "doc_id long, item_id long, containment double"

    def searched(items: Items) -> DataFrame:
        sent = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, offsets, data in pieces(batch.column(1)):
                    found = list(_items_in(sent.value, offsets, data))
                    text, item, share = zip(*found) if found else ((), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([first + t for t in text], pa.int64())), pa.array(item, pa.int64()), pa.array(share, pa.float64())],
                        ["doc_id", "item_id", "containment"])

        return texts.mapInArrow(run, schema)

    found = [searched(items) for items in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
