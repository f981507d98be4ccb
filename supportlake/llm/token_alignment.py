"""How the tokens of two vocabularies correspond, and how often over a whole corpus.

Both vocabularies cut the same bytes. Where a token of each ends at one place, a
*group* ends; a token of one and a token of the other are *linked* where they
overlap. A first pass over the documents counts, for each pair of token ids, the
documents that link it. The distinct pairs get numbers by minimal perfect hashing,
so that the counts are dense vectors without keys, which tasks add up as a tree.
A second pass aligns the documents again and looks up the counts of their links.

Pairs are handled in blocks of bounded size, each with all pairs of its first ids.
One block holds most corpora; each further one is a further pass over the documents.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import remove_own_dir, run_dir
from .byte_bpe import ROWS, WORDS, Pieces, Vocabulary, ragged
from .perfect_hash import PerfectHash

SPACE = "▁"
#: Pieces that are encoded as one text.
TOGETHER = 200
#: Pairs of token ids whose counts are held at once; a block takes about 13 bytes a pair.
BLOCK_PAIRS = 8_000_000


class ByteVocabulary(Vocabulary):
    """A byte-level vocabulary, from a file that lists its tokens in printable characters, one for each byte."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            listed = json.load(file)["model"]["vocab"]
        plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]  # these stand for themselves
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte[c] for c in token): i for token, i in listed.items() if all(c in byte for c in token)}
        super().__init__({i: token for token, i in ranks.items()})
        # The ids follow the order of the merges, so they can serve as ranks.
        self.model = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def lists(self, texts: list[str]) -> list[list[int]]:
        return list(map(self.model.encode_ordinary, texts))


class PieceVocabulary(Vocabulary):
    """A vocabulary that writes a space as U+2581; every text begins with a space."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError(f"{path} has tokens that reach from one word into the next")
        super().__init__({i: bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)})
        self.space = self.model.piece_to_id(SPACE)

    def lists(self, texts: list[str]) -> list[list[int]]:
        # The model puts a space before what it is given, so each text is given without its first.
        return [own or [self.space] for own in self.model.encode([text[1:] for text in texts], num_threads=1)]


class Aligned(NamedTuple):
    """The tokens of some distinct pieces of text, as parallel arrays with the bounds of the pieces in them."""

    a: np.ndarray
    a_bounds: np.ndarray
    b: np.ndarray
    b_bounds: np.ndarray
    links: np.ndarray      # pairs of token ids
    link_bounds: np.ndarray
    a_after: np.ndarray    # tokens up to the end of each group
    b_after: np.ndarray
    group_bounds: np.ndarray
    exact: np.ndarray      # whether both vocabularies spell the piece


def _encoded(pieces: list[str], vocabulary: ByteVocabulary | PieceVocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, bounds, exact): the tokens of each piece, and whether they spell it.

    Many pieces are encoded as one text, since no token reaches from one into the
    next. Only white space at a piece's end could, so such a piece ends its text.
    """
    cuts = [0, *(i + 1 for i, piece in enumerate(pieces) if piece[-1].isspace()), len(pieces)]
    groups = [pieces[i:min(i + TOGETHER, b)] for a, b in zip(cuts, cuts[1:]) for i in range(a, b, TOGETHER)]
    found, sizes, exact = [], [], []
    for group, ids in zip(groups, vocabulary.lists(["".join(g) for g in groups])):
        if b"".join(map(vocabulary.tokens.__getitem__, ids)) == "".join(group).encode():
            found.append(ids)
            sizes += [len(piece.encode()) for piece in group]
            exact += [True] * len(group)
            continue
        for piece, ids in zip(group, vocabulary.lists(group)):
            spelled = b"".join(map(vocabulary.tokens.__getitem__, ids))
            found.append(ids)
            sizes.append(len(spelled))
            exact.append(spelled == piece.encode())
    ids = np.fromiter(chain.from_iterable(found), np.int32)
    return ids, np.searchsorted(np.cumsum(vocabulary.sizes[ids]), np.cumsum([0, *sizes]), "right"), np.array(exact, bool)


def _kept(ids: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)
    return ids[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes * keep)])


def align(pieces: list[str], first: Vocabulary, second: Vocabulary) -> Aligned:
    """Align pieces that no token reaches beyond. One that either vocabulary can't spell has no tokens."""
    coded = [_encoded(pieces, vocabulary) for vocabulary in (first, second)]
    exact = coded[0][2] & coded[1][2]
    (a, a_bounds), (b, b_bounds) = (_kept(ids, bounds, exact) for ids, bounds, _ in coded)
    a_ends, b_ends = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
    cuts = np.concatenate([[0], a_ends])[a_bounds]
    is_a, is_b = np.zeros(cuts[-1], bool), np.zeros(cuts[-1], bool)
    is_a[a_ends - 1] = is_b[b_ends - 1] = True
    before_a, before_b = np.cumsum(is_a, dtype=np.int32) - is_a, np.cumsum(is_b, dtype=np.int32) - is_b
    # Two tokens overlap in one stretch without a token's end inside, so each end of either kind closes one link.
    link, group = np.flatnonzero(is_a | is_b), np.flatnonzero(is_a & is_b)
    return Aligned(a, a_bounds, b, b_bounds, a[before_a[link]].astype(np.int64) << 32 | b[before_b[link]], np.searchsorted(link, cuts),
                   before_a[group] + 1, before_b[group] + 1, np.searchsorted(group, cuts), exact)


def group_texts(found: Aligned) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each piece: the ids of each group of both vocabularies."""
    a_size, b_size = np.diff(found.a_after, prepend=0), np.diff(found.b_after, prepend=0)
    place_a = np.arange(len(found.a)) + np.repeat(found.b_after - b_size, a_size)
    place_b = np.arange(len(found.b)) + np.repeat(found.a_after, b_size)
    out = np.empty(len(found.a) + len(found.b), object)
    for ids, place, last, mark in ((found.a, place_a, found.a_after, "|"), (found.b, place_b, found.b_after, ";")):
        size = int(ids.max(initial=-1)) + 1
        closing = np.zeros(len(ids), np.int64)
        closing[last - 1] = size
        out[place] = np.array([f"{i}{end}" for end in (",", mark) for i in range(size)], object)[ids + closing]
    bounds = (found.a_bounds + found.b_bounds).tolist()
    return ["".join(out[a:b].tolist())[:-1] for a, b in zip(bounds, bounds[1:])]


class PairCounts(NamedTuple):
    """How many documents link each pair of a block, and whether no pair of the same first id has more."""

    number: PerfectHash
    count: np.ndarray
    best: np.ndarray


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _exact_texts(pieces: Pieces, found: Aligned) -> np.ndarray:
    """Whether all pieces of each text have their tokens."""
    wrong = np.concatenate([[0], np.cumsum(~found.exact[pieces.numbers])])[pieces.bounds]
    return np.diff(wrong) == 0


def _texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text), with a space before each text that is not empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(text == "", text).otherwise(F.concat(F.lit(" "), text)).alias("text"))


def _document_counts(docs: DataFrame, first: Vocabulary, second: Vocabulary) -> DataFrame:
    """(first_id, pair, n): for stretches of the documents, how many link each pair; a pair occurs once for each stretch."""
    sent = docs.sparkSession.sparkContext.broadcast((first, second))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                pieces = Pieces.of(part.column(0))
                found = align(pieces.distinct, *sent.value)
                known, link = np.unique(found.links, return_inverse=True)
                text, n, m = np.repeat(np.arange(len(part)), np.diff(pieces.bounds)), max(1, len(pieces.distinct)), max(1, len(known))
                kept = _exact_texts(pieces, found)[text]
                own = _distinct(text[kept] * n + pieces.numbers[kept])  # the distinct pieces of each text, then its distinct links
                sizes = np.diff(found.link_bounds)[own % n]
                own = _distinct(np.repeat(own // n, sizes) * m + link[ragged(found.link_bounds[own % n], sizes)])
                counts = np.bincount(own % m, minlength=len(known))
                yield pa.RecordBatch.from_arrays([pa.array((known >> 32).astype(np.int32)), pa.array(known), pa.array(counts, pa.int64())], ["first_id", "pair", "n"])

    return _texts(docs).select("text").mapInArrow(run, "first_id int, pair long, n long")


def _blocks(counts: DataFrame, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of first ids whose distinct pairs fit in one block; a single id may have as many pairs as the second vocabulary has ids."""
    start = held = end = 0
    for first_id, n in sorted(tuple(r) for r in counts.groupBy("first_id").agg(F.count_distinct("pair")).collect()):
        if held and held + n > size:
            yield start, end
            start, held = end, 0
        held, end = held + n, first_id + 1
    yield start, end


def _summed(counts: DataFrame) -> PairCounts:
    """The counts of one block, from those of the stretches."""
    keys = np.sort(counts.select("pair").distinct().toArrow().column(0).to_numpy())
    number = PerfectHash(keys)
    if not len(keys):
        return PairCounts(number, keys, keys.astype(bool))
    sent = counts.sparkSession.sparkContext.broadcast(number)

    def dense(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value.keys), np.int64)
        for batch in rows:
            at = sent.value(batch.column(0).to_numpy())
            total += np.bincount(at, batch.column(1).to_numpy(), len(total)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    # A vector pays where it is no longer than the counts it sums up.
    tasks = max(1, min(counts.rdd.getNumPartitions(), counts.count() // len(keys)))
    vectors = counts.select("pair", "n").coalesce(tasks).mapInArrow(dense, "total binary")
    total = vectors.rdd.map(lambda r: np.frombuffer(r.total, np.int64)).treeReduce(np.add)
    order = np.argsort(number.keys)
    first_id = number.keys[order] >> 32
    starts = np.flatnonzero(np.diff(first_id, prepend=-1))
    best = np.zeros(len(total), bool)
    best[order] = total[order] == np.repeat(np.maximum.reduceat(total[order], starts), np.diff(starts, append=len(order)))
    return PairCounts(number, total, best)


def _looked_up(docs: DataFrame, first: Vocabulary, second: Vocabulary, counts: PairCounts, begun: bool) -> DataFrame:
    """Align the documents and add up what a block says of their links; ``begun`` if another block has been added before."""
    sent = docs.sparkSession.sparkContext.broadcast((first, second, counts))
    names = ["doc_id", "text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, counts = sent.value
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                pieces = Pieces.of(part.column("text"))
                found = align(pieces.distinct, first, second)
                exact = _exact_texts(pieces, found)

                def summed(of_piece: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(of_piece[pieces.numbers])])[pieces.bounds]).astype(np.int64) * exact

                place = counts.number(found.links)
                sums = [summed(np.diff(x)) for x in (found.a_bounds, found.b_bounds, found.group_bounds, found.link_bounds)]
                for name, values in (("n_best", counts.best), ("count_sum", counts.count)):
                    of_link = np.append(values.astype(np.int64), 0)[place]  # a pair of another block has place -1 and adds nothing
                    before = part.column(name).to_numpy() if begun else 0
                    sums.append(summed(np.diff(np.concatenate([[0], np.cumsum(of_link)])[found.link_bounds])) + before)
                written, bounds = group_texts(found), pieces.bounds.tolist()
                groups = [";".join(map(written.__getitem__, pieces.numbers[a:b].tolist())) if whole else "" for a, b, whole in zip(bounds, bounds[1:], exact.tolist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), *map(pa.array, sums), pa.array(groups, pa.string())], names)

    kept = docs.select("doc_id", "text", *(["n_best", "count_sum"] if begun else []))
    return kept.mapInArrow(run, "doc_id long, text string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def align_tokens(docs: DataFrame, first: Vocabulary, second: Vocabulary, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """One row for each document: how the tokens of two vocabularies align in it, and how common its links are.

    Columns: doc_id; n_a, n_b: tokens of each vocabulary; n_groups; n_links; n_best:
    links whose pair is linked in as many documents as any pair of its first id;
    count_sum: the documents that link the pair, summed over the links; groups:
    the ids as ``a1,a2|b1;a3|b2,b3``. A null or empty text, or one that a vocabulary
    can't spell, has zeros and no groups. Each row counts as a document, repeated
    ones too; a null id stays null. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "token-alignment")
    _document_counts(docs, first, second).write.parquet(folder)
    counts = spark.read.parquet(folder)
    out = _texts(docs)
    for i, (low, high) in enumerate(_blocks(counts, block_pairs)):
        if i:
            out = out.checkpoint()
        out = _looked_up(out, first, second, _summed(counts.where(F.col("first_id").between(low, high - 1))), i > 0)
    remove_own_dir(spark, folder)
    return out.drop("text")
