"""Document fingerprints from spot signatures: content words that follow common words.

Common words are the anchors. Each anchor, and the beginning of the text, starts
a chain of the next content words, and the hash of anchor and chain is one
signature. Navigation, markup and lists have few common words and so hardly
count. Texts with hardly any common word, and long stretches without one, take
further anchors from their own words: those with the smallest hash among a few
neighbours, so that every word there is part of a signature. A fingerprint is the sorted set of a text's signatures as hexadecimal
digits, eight for each. Sets are compared by their Jaccard similarity; sets whose
sizes alone rule out the similarity asked for are in partitions that never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrays import _LOWER, Hashed, joined, mix, pieces, word_hashes, word_spans

CHAIN = 3
# Common words of English, German, French and Spanish.
ANCHORS = """a an and are as at be but by for from has have in is it not of on or that the this to was were which will with
    auf aus das dem den der des die ein eine für im ist mit nicht sich sie und von zu
    au aux ce dans des du elle est et il la le les ne pas pour que qui sur un une
    al con de del el en es las lo los no para por se su un una y""".split()
_ANCHOR_HASHES = np.unique(word_hashes(*joined(w.encode() + b" " for w in ANCHORS))[0])
#: A text with fewer anchors than one in so many words, and a stretch of more words than this without any, has anchors of its own.
_SPARSE, _STRETCH = 10, 20
#: Slices in which documents are put in order at most.
SLICES = 10_000
_IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word without the punctuation around it, number of words before each text).

    Words of punctuation only stay as they are. In scripts written without
    spaces, such as Chinese, Japanese and Thai, each character is a word.
    """
    start, end, _ = word_spans(offsets, data)
    lead, second, third = data, np.append(data[1:], 0)[:len(data)], np.append(data[2:], [0, 0])[:len(data)]
    single = ((lead >= 0xE4) & (lead <= 0xE9) | (lead == 0xE3) & (second >= 0x81) | (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
              | (lead == 0xE1) & ((second >= 0x80) & (second <= 0x82) | (second == 0x9E) | (second == 0x9F))) & (third >= 0x80)
    if single.any():
        own = np.flatnonzero(single)
        begin = np.unique(np.concatenate([start, own, own + 3]))
        run = np.searchsorted(start, begin, "right") - 1
        inside = begin < end[run]
        begin, run = begin[inside], run[inside]
        start, end = begin, np.minimum(end[run], np.append(begin[1:], len(data)))
    mark = _IS_MARK[data]
    for first, size in ((np.flatnonzero(lead == 0xC2), 2), (np.flatnonzero((lead == 0xE2) & (second == 0x80)), 3)):  # such as « and “
        for j in range(size):
            mark[np.minimum(first + j, len(data) - 1)] = True
    at = np.arange(len(data))
    following = np.minimum.accumulate(np.where(mark, len(data), at)[::-1])[::-1]
    before = np.maximum.accumulate(np.where(mark, -1, at))
    if len(start):
        lettered = following[start] < end
        start, end = np.where(lettered, following[start], start), np.where(lettered, before[end - 1] + 1, end)
    return mix(Hashed(_LOWER[data]).between(start, end)), np.searchsorted(start, offsets)


def _own_anchors(words: np.ndarray, bounds: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Words that serve as anchors where common words are missing: the smallest hash of each CHAIN + 1 words in a row."""
    width = CHAIN + 1
    if len(words) < width:
        return np.zeros(0, int)
    listed = np.flatnonzero(anchor)
    cuts = np.unique(np.concatenate([bounds, listed, listed + 1]))
    size = np.diff(cuts)
    count = np.diff(bounds)
    sparse = np.repeat(np.diff(np.searchsorted(listed, bounds)) * _SPARSE < count, count)
    wanted = (np.repeat(size, size) > _STRETCH) | sparse
    first = np.flatnonzero(wanted & (np.arange(len(words)) + width <= np.repeat(cuts[1:], size)))
    return np.unique(first + words[first[:, None] + np.arange(width)].argmin(axis=1))


def signature_sets(offsets: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct 32-bit signatures of each text; none for a text without words."""
    words, bounds = _words(offsets, data)
    anchor = _ANCHOR_HASHES[np.minimum(np.searchsorted(_ANCHOR_HASHES, words), len(_ANCHOR_HASHES) - 1)] == words
    content = np.flatnonzero(~anchor)
    chained = np.append(words[content], np.zeros(CHAIN, np.uint64))
    text = np.append(np.searchsorted(bounds, content, "right"), np.full(CHAIN, -1))
    anchor[_own_anchors(words, bounds, anchor)] = True
    at = np.unique(np.concatenate([np.flatnonzero(anchor), bounds[:-1][np.diff(bounds) > 0]]))
    own = np.searchsorted(bounds, at, "right")
    total = np.where(anchor[at], words[at], np.uint64(1))
    after = np.searchsorted(content, at + anchor[at])
    for j in range(CHAIN):
        total = mix(total) + np.where(text[after + j] == own, chained[after + j], np.uint64(0))
    signatures = (mix(total) >> np.uint64(32)).astype(">u4")
    cuts = np.searchsorted(at, bounds)
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield np.unique(signatures[a:b])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets; two empty sets are equal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def fingerprint(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) for each row. Equal texts have equal fingerprints; that of an empty or null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [own.tobytes().hex() for _, offsets, data in pieces(batch.column(1)) for own in signature_sets(offsets, data)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, fingerprint string")


def similar_fingerprints(prints: DataFrame, percent: int = 80) -> DataFrame:
    """(first_id, other_id, likeness) of pairs of different fingerprints with a Jaccard similarity of ``percent`` or more.

    Equal fingerprints are represented by their smallest doc_id. Each set is in
    the partition of its size and looks one partition up, and it is indexed by
    those signatures of which two similar sets must share one.
    """
    sets = (prints.where("fingerprint != ''").groupBy("fingerprint").agg(F.min("doc_id").alias("id")).dropna()
                  .withColumn("n", (F.length("fingerprint") / 8).cast("int")))
    sets = sets.withColumn("part", F.floor(F.log("n") / np.log(100 / percent) + 1e-9))
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    keyed = sets.withColumn("key", F.explode(F.transform(F.sequence(F.lit(0), (prefix - 1).cast("int")), lambda i: F.substring("fingerprint", i * 8 + 1, F.lit(8)))))
    keyed = keyed.select("id", "n", "part", "key")
    other = keyed.withColumn("part", F.explode(F.array(F.col("part"), F.col("part") - 1, F.col("part") + 1))).toDF("other", "m", "part", "key")
    pairs = keyed.join(other, ["part", "key"]).where((F.col("id") < F.col("other")) & (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent))
    listed = lambda c: F.transform(F.sequence(F.lit(0), (F.length(c) / 8 - 1).cast("int")), lambda i: F.substring(c, i * 8 + 1, F.lit(8)))
    full = (pairs.select("id", "other").distinct().join(sets.select("id", F.col("fingerprint").alias("a")), "id")
                 .join(sets.select(F.col("id").alias("other"), F.col("fingerprint").alias("b")), "other"))
    both = F.size(F.array_intersect(listed("a"), listed("b")))
    alike = both / (F.length("a") / 8 + F.length("b") / 8 - both)
    return full.select(F.col("id").alias("first_id"), F.col("other").alias("other_id"), alike.alias("likeness")).where(F.col("likeness") >= percent / 100)


def with_next(docs: DataFrame, per_slice: int = 5_000) -> DataFrame:
    """(doc_id, text, following) for each row: ``following`` is the text with the next smaller doc_id; after the last comes the first.

    The ids are cut at quantiles, into slices of about ``per_slice`` documents and at most ``SLICES``.
    Each slice is put in order by one task, and the first document of a slice is also
    sent to the slice before it, so texts are moved once. Null ids come last;
    rows with equal ids are ordered by their text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    n = max(1, min(SLICES, docs.count() // per_slice))
    cuts = docs.select("doc_id").dropna().approxQuantile("doc_id", [i / n for i in range(1, n)], 1 / (4 * n)) if n > 1 else []
    cuts = np.unique(np.array(cuts, float))  # where exactly a slice ends doesn't matter

    @F.pandas_udf("long")
    def slice_of(ids: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, ids.to_numpy().astype(float)))

    part = F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(slice_of(F.coalesce("doc_id", F.lit(0)))).cast("long")
    docs = docs.withColumn("part", part)
    order = F.struct(F.col("doc_id").isNull(), F.bitwise_not("doc_id"), "text")  # the complement turns the order round without overflow
    heads = docs.groupBy("part").agg(F.min(order).alias("head"))
    slices = Window.partitionBy(F.lit(1))  # a number for each slice
    before = F.coalesce(F.lag("part").over(slices.orderBy("part")), F.max("part").over(slices))
    moved = heads.join(heads.select("part").withColumn("goes_to", before), "part")
    moved = moved.select(F.lit(None).cast("long").alias("doc_id"), "head.text", F.col("goes_to").alias("part"), F.lit(True).alias("guest"))
    rows = docs.withColumn("guest", F.lit(False)).unionByName(moved).repartition("part").sortWithinPartitions(
        "part", "guest", F.col("doc_id").desc_nulls_last(), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            guests = batch.column(3).to_pylist()
            ids, texts, first = batch.column(0), batch.column(1), 0
            if held is not None and len(batch):
                yield pa.RecordBatch.from_arrays([held[0], held[1], texts.slice(0, 1)], names)
            held = None
            own = pa.array([not g for g in guests[:-1]], pa.bool_())
            n = len(batch) - 1
            yield pa.RecordBatch.from_arrays([ids.slice(0, n), texts.slice(0, n), texts.slice(1)], names).filter(own)
            if not guests[-1]:
                held = ids.slice(n), texts.slice(n)

    names = ["doc_id", "text", "following"]
    return rows.select("doc_id", "text", "part", "guest").mapInArrow(run, "doc_id long, text string, following string")
