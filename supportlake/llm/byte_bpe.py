"""Byte-level BPE: texts to token ids and back, by replaying all merges over the distinct words of a stretch of the corpus.

A text is cut into words, and no merge crosses a word's edge, so each distinct
word is merged once, however often it occurs. Texts are first cut at their spaces,
which costs no Python per word; only distinct pieces are looked at further. The words lie side by side as a
linked list of tokens. An index tells for each merge at which positions a pair of
neighbours is waiting for it; merges are applied in the order of their rank, each
at all its positions, and only the pairs beside a merged one are looked at again.
The work of a merge depends on where it applies, not on the words' lengths.
"""

from __future__ import annotations

from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabularies of this kind cut a text: endings, words, numbers and marks, each with the space before it, and white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words are merged for so many rows at a time.
ROWS = 2_500
_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each stretch, one stretch after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def gather(values: np.ndarray, bounds: np.ndarray, numbers: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(values, bounds) of texts that are runs of numbered parts, from those of the parts."""
    sizes = np.diff(bounds)[numbers]
    return values[ragged(bounds[numbers], sizes)], np.concatenate([[0], np.cumsum(sizes)])[ends]


class Pieces(NamedTuple):
    """Texts as runs of distinct pieces, each from one space to the next."""

    distinct: list[str]
    numbers: np.ndarray  # the piece at each place of the joined texts
    bounds: np.ndarray   # how many places lie before each text

    @classmethod
    def of(cls, texts: pa.Array) -> Pieces:
        """A piece begins with a text and at each space that follows no other white space; a null text has none."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
        at = at - at[0]
        begins = data == 32
        begins[1:] &= ~_BLANK[data[:-1]]
        # White space beyond ASCII ends in such bytes. Some other marks do too, and then just stay in one piece with what follows.
        begins[2:] &= data[:-2] != 0xC2
        begins[3:] &= ~(np.isin(data[:-3], (0xE1, 0xE2, 0xE3)) & np.isin(data[1:-2], (0x80, 0x81, 0x9A)))
        begins[at[:-1][np.diff(at) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        return cls(distinct.tolist(), pieces.indices.to_numpy(), np.searchsorted(starts, at))


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class Vocabulary:
    """Tokens as byte strings by id."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens = dict(sorted(tokens.items()))
        self.sizes = np.zeros(max(tokens) + 1, np.int64)
        self.sizes[list(tokens)] = [len(t) for t in tokens.values()]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens.values()), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, size of each token)."""
        sizes = self.sizes[ids]
        return self.data[ragged(self.starts[ids], sizes)], sizes


class Merges(Vocabulary):
    """A vocabulary in which a token's id is also the rank of the merge that makes it.

    Any two neighbours that spell a token merge, and a word that is a token is taken as it is.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__({rank: token for token, rank in ranks.items()})
        self.ranks, self.base = ranks, max(ranks.values()) + 2
        pairs = sorted((ranks[token[:i]] * self.base + ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.merged = np.array(pairs or [(-1, -1)], np.int64).T.copy()
        #: Tokens that can meet a neighbour with which a merge of a smaller rank than their own is due.
        self.hasty = {int(t) for pair, rank in pairs for t in divmod(pair, self.base) if t > rank}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])

    @classmethod
    def read(cls, path: str) -> Merges:
        """From a file with one token a line, in base64, and its rank."""
        with open(path, "rb") as lines:
            return cls({b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the tokens of all texts, and how many of them lie before each text."""
        cut = regex.compile(WORDS).findall
        numbers = _Numbers()
        found = [cut(text) for text in texts]
        words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(found)), np.int32)
        ids, bounds = self.replay([word.encode() for word in numbers])
        return gather(ids, bounds, words, np.cumsum([0, *map(len, found)]))

    def _merge(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of neighbours, or -1."""
        pair = first * self.base + second
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the tokens of all words, and how many of them lie before each word."""
        # A cell for each byte, with one more before each word and at the end, whose token merges with none.
        none = self.base - 1
        begin = np.cumsum([0, *(len(w) + 1 for w in words)])
        token = np.full(begin[-1] + 1, none, np.int64)
        inside = np.ones(len(token), bool)
        inside[begin] = False
        token[inside] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int64)
        for i in np.flatnonzero(whole >= 0):  # a word that is a token needs no merges
            token[begin[i] + 1:begin[i + 1]] = -1
        token[begin[:-1][whole >= 0] + 1] = whole[whole >= 0]
        cells = np.arange(len(token))
        left, right = cells - 1, np.minimum(cells + 1, len(cells) - 1)
        merge = np.append(self._merge(token[:-1], token[1:]), -1)
        merge[begin[:-1][whole >= 0] + 1] = -1
        waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        order: list[int] = []

        def wait(places: np.ndarray) -> None:
            places = places[merge[places] >= 0]
            places = places[np.argsort(merge[places])]
            ranks = merge[places]
            cuts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])[:len(ranks)])
            for rank, a, b in zip(ranks[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(places)]):
                if rank not in waiting:
                    heappush(order, rank)
                waiting[rank].append(places[a:b])

        wait(cells)
        while order:
            rank = heappop(order)
            at = np.sort(np.concatenate(waiting.pop(rank)))
            at = at[(merge[at] == rank) & np.append(True, at[1:] != at[:-1])]  # the others have a neighbour that was merged with another
            places, gone = at, right[at]
            if (gone[:-1] == at[1:]).any():  # of overlapping pairs, as in a row of one letter, every other merges
                run = np.flatnonzero(np.append(True, gone[:-1] != at[1:]))
                place = np.arange(len(at))
                at = at[(place - run[np.searchsorted(run, place, "right") - 1]) % 2 == 0]
                gone = right[at]
            before, after = left[at], right[gone]
            if rank in self.hasty and len(at) > 1:
                beside = np.where(np.append(False, before[1:] == gone[:-1]), rank, token[before])
                new = np.stack([self._merge(beside, np.full(len(at), rank)), self._merge(np.full(len(at), rank), token[after])])
                sooner = ((new >= 0) & (new < rank)).any(axis=0)
                if sooner.any():  # what follows in the same word has to wait for the new pair
                    word = np.searchsorted(begin, at)
                    seen = np.cumsum(sooner) - sooner
                    late = seen > seen[np.searchsorted(word, word)]
                    if late.any():
                        wait(places[places >= at[late][0]])
                        at, gone, before, after = at[~late], gone[~late], before[~late], after[~late]
            token[at], token[gone], merge[gone] = rank, -1, -1
            right[at], left[after] = after, at
            touched = np.concatenate([at, left[at]])
            merge[touched] = self._merge(token[touched], token[right[touched]])
            wait(touched)
        token[begin] = -1
        kept = np.flatnonzero(token >= 0)
        return token[kept].astype(np.int32), np.searchsorted(kept, begin)


def encode(docs: DataFrame, merges: Merges) -> DataFrame:
    """(doc_id, ids) for each row; a null or empty text has no tokens. Other columns are left out."""
    sent = docs.sparkSession.sparkContext.broadcast(merges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                pieces = Pieces.of(part.column(1))
                ids, bounds = gather(*sent.value.encode(pieces.distinct), pieces.numbers, pieces.bounds)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, merges: Merges) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that each row's token ids stand for; none for a row without tokens."""
    sent = tokens.sparkSession.sparkContext.broadcast(merges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                ids = part.column(1)
                data, sizes = sent.value.decode(ids.flatten().to_numpy())
                at = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])]
                decoded = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part.column(0), ids, decoded.cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
