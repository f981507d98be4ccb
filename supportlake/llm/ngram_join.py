"""Near-duplicate documents by a join on word shingles with a Jaccard similarity of 0.8 or more.

The join is exact. All shingles stand in one global order, rare ones first, and
a document is indexed by the start of its ordered set only:

1. A table of counters tells how frequent each shingle is. It has a fixed
   size, so it can be sent to every task; where two shingles share a counter,
   the join does more work but finds the same pairs.
2. Of a document with n shingles, at most m = n - ceil(0.8 n) can be missing in
   a similar one. If its first m + 1 shingles are rare, one of them is shared,
   and each is a signature. Otherwise the prefix reaches into frequent
   shingles. These are dealt into groups by their hash, the prefix grows until
   it holds m + 1 shingles beyond the first of each group, and each pair of
   shingles within a group is a signature: two similar documents then share a
   rare shingle or such a pair. Passages that thousands of documents share thus
   link only documents that consist of little else.
3. Documents with equal sets are one node. Nodes that share a signature are
   candidates. Bitmaps of their shingles rule out most pairs that are not similar,
   and only the texts of the others are fetched and compared in full. First each
   node meets one centre of its signatures, the likely original; then other
   centres; and last all candidates that are still in different components,
   once for each set of nodes that share signatures. A group of n near copies thus
   costs about n comparisons, not n * n.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import remove_own_dir, run_dir
from ..operators.graph import component_roots
from .arrays import mix, pieces, shingle_sets

PERCENT = 80
COUNTERS = 1 << 20
#: The level from which shingles are frequent.
FREQUENT = 6
_CHUNK = 1 << 16
_BITS = [f"bits{i}" for i in range(16)]
_PROFILE = ["doc_id", "text_hash", "n_shingles", "node"]
#: Documents with fewer shingles are indexed by single shingles only.
_SINGLES_BELOW = 50
_SIZE_STEPS = [1]
while _SIZE_STEPS[-1] < 1 << 50:  # sizes of similar sets are at most one step apart
    _SIZE_STEPS.append(_SIZE_STEPS[-1] * 100 // PERCENT + 1)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with its set's size and hash; then this task's shingle counters, in chunks."""
    counters, waiting, held = np.zeros(COUNTERS, np.int64), [], 0
    for batch in batches:
        sizes, nodes = [], []
        for _, offsets, data in pieces(batch.column(1)):
            for own in shingle_sets(offsets, data):
                sizes.append(len(own))
                nodes.append(int(mix(own ^ np.uint64(len(own))).sum(dtype=np.uint64)))
                waiting.append(own & np.uint64(COUNTERS - 1))
                held += len(own)
            if held > 4 * COUNTERS:
                counters += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTERS)
                waiting, held = [], 0
        none = pa.nulls(len(batch))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(np.array(nodes, np.uint64).view(np.int64)),
             none.cast(pa.int32()), none.cast(pa.binary())], [*_PROFILE, "chunk", "counts"])
    if waiting:
        counters += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTERS)
    yield _chunks({i: counters[i * _CHUNK:(i + 1) * _CHUNK] for i in range(COUNTERS // _CHUNK)}, _PROFILE)


def _chunks(sums: dict[int, np.ndarray], before: list[str]) -> pa.RecordBatch:
    none = pa.nulls(len(sums)).cast(pa.int64())
    return pa.RecordBatch.from_arrays(
        [none] * len(before) + [pa.array(list(sums), pa.int32()), pa.array([x.astype(np.int64).tobytes() for x in sums.values()], pa.binary())],
        [*before, "chunk", "counts"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            got = np.frombuffer(counts.as_buffer(), np.int64)
            sums[chunk] = sums[chunk] + got if chunk in sums else got
    yield _chunks(sums, [])


def frequency_levels(profiles: DataFrame) -> np.ndarray:
    """For each counter, how far it exceeds the usual count, in standard deviations of it."""
    chunks = profiles.where("chunk is not null").select("chunk", "counts")
    for salts in (16, 1):  # so that no task adds up what all tasks have counted
        chunks = chunks.withColumn("salt", F.spark_partition_id() % salts).repartition("chunk", "salt").select(
            "chunk", "counts").mapInArrow(_added, "chunk int, counts binary")
    total = np.zeros(COUNTERS, np.int64)
    for row in chunks.collect():  # COUNTERS numbers, whatever the input
        total[row.chunk * _CHUNK:(row.chunk + 1) * _CHUNK] += np.frombuffer(row.counts, np.int64)
    usual = total.mean()
    return np.clip((total - usual) / max(usual ** 0.5, 2.5), 0, 255).astype(np.uint8)


def signatures(own: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, int]:
    """(signatures of a shingle set, as the module describes; how many of its shingles are rare)."""
    n = len(own)
    spare = n - (PERCENT * n + 99) // 100
    level = levels[own & np.uint64(len(levels) - 1)]
    rare = int((level < FREQUENT).sum())
    own = own[np.argsort(level, kind="stable")]
    if rare > spare:
        return own[:spare + 1], rare
    frequent, found = own[rare:], [own[:rare]]
    step = bisect.bisect_right(_SIZE_STEPS, n) - 1
    for at in (step, step + 1):
        if _SIZE_STEPS[at] < _SINGLES_BELOW:
            found.append(own[:spare + 1])
            continue
        group = ((frequent >> np.uint64(20)) % np.uint64(_SIZE_STEPS[at] // 10)).astype(np.int64)
        again = np.ones(len(group), bool)
        again[np.unique(group, return_index=True)[1]] = False
        end = int(np.searchsorted(rare + np.cumsum(again), spare + 1)) + 1
        order = np.argsort(group[:end], kind="stable")
        tokens, group = frequent[:end][order], group[:end][order]
        apart = 1
        while (same := group[apart:] == group[:-apart]).any():
            found.append(mix(tokens[:-apart][same] * np.uint64(0x9FB21C651E98DF25) + tokens[apart:][same] + np.uint64(at)))
            apart += 1
    return np.unique(np.concatenate(found)), rare


def _parity(own: np.ndarray, size: int = 64 * len(_BITS)) -> np.ndarray:
    """``size`` bits, each telling whether an odd number of the shingles falls there."""
    return np.packbits(np.bincount((own >> np.uint64(8) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1)


def _long_parity(own: np.ndarray) -> bytes | None:
    """At least two bits for each shingle of a large set, which would fill the usual number of bits."""
    return _parity(own, 2 << len(own).bit_length()).tobytes() if len(own) > 500 else None


def _signed(levels):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in pieces(batch.column(1)):
                found, nodes, sizes, shares, parity, long = [], [], [], [], [], []
                for own in shingle_sets(offsets, data):
                    signed, rare = signatures(own, levels.value) if len(own) else (own, 0)
                    found.append(signed.view(np.int64))
                    shares.append(1000 * rare // max(len(own), 1))
                    nodes.append(int(mix(own ^ np.uint64(len(own))).sum(dtype=np.uint64)))
                    sizes.append(len(own))
                    parity.append(_parity(own))
                    long.append(_long_parity(own))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(nodes, np.uint64).view(np.int64)), pa.array(sizes, pa.int32()), pa.array(shares, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found))), pa.array(long, pa.binary()), *map(pa.array, np.array(parity).view(np.int64).T)],
                    ["node", "n", "rare", "signatures", "long", *_BITS])
    return run


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of which the bits for large sets, where both have them, do not rule out that they are similar."""
    for batch in batches:
        keep = []
        for both, left, right in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
            if left is None or right is None:
                keep.append(True)
                continue
            x, y = sorted((np.frombuffer(b, np.uint8) for b in (left, right)), key=len)
            while len(y) > len(x):
                y = y[:len(y) // 2] ^ y[len(y) // 2:]
            keep.append(int(np.bitwise_count(x ^ y).sum()) * (100 + PERCENT) <= both * (100 - PERCENT))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for (_, *left), (_, *right) in zip(*(pieces(batch.column(i), 1) for i in (2, 3))):
            a, b = next(shingle_sets(*left)), next(shingle_sets(*right))
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    Two documents link when their sets of distinct five-word shingles have a
    Jaccard similarity of 0.8 or more; component_id is the smallest id that links
    reach. A text of one to four words has one shingle, the whole sequence.
    Empty and null texts link with nothing. Where an id is repeated, each row has
    the component of its own text. A row with a null id belongs to the component
    of an equal text, if there is one, and has a null component_id if not. Other
    columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    out = run_dir(spark, "ngram-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    profiles = stored(docs.mapInArrow(_profiles, "doc_id long, text_hash long, n_shingles long, node long, chunk int, counts binary"), "profiles")
    levels = spark.sparkContext.broadcast(frequency_levels(profiles))
    members = profiles.where("chunk is null").select("doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    first = members.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first")).select("node", F.col("first.doc_id").alias("first_id"), "first.text_hash")

    bits = ", ".join(f"{c} long" for c in _BITS)
    signed = (docs.select("doc_id", "text").mapInArrow(_signed(levels), f"node long, n int, rare int, signatures array<long>, long binary, {bits}").where("n > 0")
                  .groupBy("node").agg(*[F.first(c).alias(c) for c in ("n", "rare", "signatures", "long", *_BITS)]))
    signed = stored(signed, "signed")
    by_signature = Window.partitionBy("signature")

    def among(rows: DataFrame, root: str, order: Column) -> DataFrame:
        """Rows of signatures whose nodes are not all of one component, with the first node of the signature by ``order`` as ``c``, its centre.

        The centre is found here, where the rows of a signature are together, so that they need not be shuffled again.
        """
        found = (rows.withColumn("low", F.min(root).over(by_signature)).withColumn("high", F.max(root).over(by_signature))
                     .where("low < high").drop("low", "high"))
        centre = F.min(F.struct(order, F.col("node"), F.col("n"), F.col(root).alias("root"))).over(by_signature)
        return found.withColumn("c", centre).withColumn("c", F.struct("c.node", "c.n", "c.root"))

    # The original of many copies has fewer rare shingles than copies with edits.
    shared = stored(among(signed.select("node", "n", "rare", F.explode("signatures").alias("signature")), "node", F.col("rare").alias("first")).drop("rare"), "shared")
    parity = signed.select("node", "n", "long", *_BITS)
    # Bits that differ are shingles that only one of the sets has; similar sets have at most a ninth of n + n_b of those.
    apart = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in _BITS), F.lit(0))
    close = (F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * PERCENT) & (apart * (100 + PERCENT) <= (F.col("n") + F.col("n_b")) * (100 - PERCENT))
    links = None

    def candidates(pairs: DataFrame, name: str) -> DataFrame:
        """Those of the pairs (a, b) that no bitmap rules out."""
        other = parity.select(F.col("node").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ["n", "long", *_BITS]])
        both = pairs.join(parity.withColumnRenamed("node", "a"), "a").join(other, "b").where(close)
        return stored(both.select("a", "b", F.col("n") + F.col("n_b"), "long", "long_b").mapInArrow(_close, "a long, b long"), f"{name}-pairs")

    def link(pairs: DataFrame, name: str) -> DataFrame:
        """Add the pairs (a, b) whose texts are similar to all links so far; returns the roots of these."""
        nonlocal links
        # Once stored, the few texts to compare are known to be few, and Spark sends their ids to the documents, not all texts to the ids.
        wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(first, "node").withColumnRenamed("first_id", "doc_id"), f"{name}-wanted")
        texts = docs.join(wanted, ["doc_id", "text_hash"]).groupBy("node").agg(F.min("text").alias("text"))
        left, right = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        full = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
        new = stored(full.mapInArrow(_similar, "a long, b long"), name)
        links = new if links is None else links.unionByName(new)
        return component_roots(links, "a", "b")

    def still_open(roots: DataFrame, name: str) -> DataFrame:
        """``shared`` with current components and other centres, where a signature has several components."""
        rows = shared.drop("c").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        return stored(among(rows, "root", F.xxhash64("signature", "node").alias("first")), name)

    def centred(rows: DataFrame) -> DataFrame:
        """The rows whose node is of another component than the centre, and of a size that can be similar."""
        return rows.where("root != c.root and least(n, c.n) * 100 >= greatest(n, c.n) * " + str(PERCENT))

    closest = (centred(shared.withColumn("root", F.col("node"))).groupBy("node", "c.node").count().toDF("a", "b", "n")
                   .groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")))
    left = still_open(link(candidates(closest, "closest"), "closest"), "closest-open")
    others = centred(left).select(F.col("node").alias("a"), F.col("c.node").alias("b")).distinct()
    left = still_open(link(candidates(others, "others"), "others"), "others-open")
    # Texts that share a long passage have hundreds of signatures in common. Of signatures with the same nodes, one will do.
    nodes = [F.count("*"), F.bit_xor(F.xxhash64("node")), F.bit_xor(F.xxhash64("node", F.lit(1)))]
    alike = left.groupBy("signature").agg(*[c.alias(f"set{i}") for i, c in enumerate(nodes)])
    left = left.join(alike.groupBy("set0", "set1", "set2").agg(F.min("signature").alias("signature")).select("signature"), "signature", "left_semi")
    left = left.select("signature", "node", "n", "root").join(parity.drop("n", "long"), "node")
    right = left.select("signature", *[F.col(c).alias(f"{c}_b") for c in ["node", "n", "root", *_BITS]])
    rest = candidates(left.join(right, "signature").where((F.col("root") < F.col("root_b")) & close)
                          .select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct(), "rest")
    # Most of these are similar. One pair for each node joins groups, and then only pairs between groups need their texts.
    roots = link(rest.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "rest-first")
    root = {x: roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab"}
    apart = rest.join(root["a"], "a", "left").join(root["b"], "b", "left").where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    link(stored(apart.select("a", "b"), "rest-apart"), "rest")

    first = first.drop("text_hash")
    linked = links.join(first.toDF("a", "id_a"), "a").join(first.toDF("b", "id_b"), "b")
    roots = component_roots(linked, "id_a", "id_b").toDF("first_id", "root")
    groups = (members.join(first.join(roots, "first_id", "left"), "node", "left")
                     .select("doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id")))
    result = run_dir(spark, "near-duplicate-groups")
    groups.write.parquet(result)
    remove_own_dir(spark, out)
    return spark.read.parquet(result)
