"""Quality scores from statistics of whole texts, by gradient-boosted trees on histograms.

Every statistic is a share, a mean or a logarithm, so short and long texts
compare. They are computed for many texts at once from Arrow's buffers. The
trees are fitted on a bounded sample of labelled rows: values fall into at most
64 bins, and a split is the best cut between bins by the gain of the logistic
loss. A fitted model is a few flat arrays (feature, threshold, children, value),
through which numpy moves all rows of a batch one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import Hashed, mix, pieces, word_spans
from .labelled import labelled_texts

#: Labelled documents that a model is fitted on at most.
TRAINING_ROWS = 20_000
_CLASSES = {
    "upper": np.isin(np.arange(256), np.arange(65, 91)), "digit": np.isin(np.arange(256), np.arange(48, 58)),
    "stop": np.isin(np.arange(256), list(b".,;:?")), "shout": np.arange(256) == ord("!"), "bar": np.arange(256) == ord("|"),
    "symbol": np.isin(np.arange(256), list(b"#$%&*<>{}[]\\^~_=+@/")), "line": np.arange(256) == 10, "other": np.arange(256) > 127,
}


def text_statistics(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """A row of statistics for each text of a piece; an empty text has zeros."""
    start, end, bounds = word_spans(offsets, data)
    n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(bounds), 1)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[at])

    columns = [np.log1p(np.diff(offsets)), np.log1p(np.diff(bounds))]
    columns += [per_text(table[data], offsets) / n_bytes for table in _CLASSES.values()]
    length = end - start
    columns += [per_text(length, bounds) / n_words, per_text(length <= 3, bounds) / n_words, per_text(length > 12, bounds) / n_words]
    words = mix(Hashed(data).between(start, end))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    again = np.append(False, (words[1:] == words[:-1]) & (text[1:] == text[:-1])) if len(words) else np.zeros(0, bool)
    columns.append(per_text(again, bounds) / n_words)
    pairs = words[:-1] * np.uint64(3) + words[1:] if len(words) else words
    distinct, triples = np.zeros(len(n_words)), np.zeros(len(n_words))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b > a:
            distinct[i] = len(np.unique(words[a:b])) / (b - a)
            triples[i] = len(np.unique(pairs[a:b - 1])) / max(b - a - 1, 1)
    return np.column_stack([*columns, distinct, triples])


@dataclass
class Trees:
    """Flat trees: node i sends a row to ``left[i]`` if its feature is at most ``threshold[i]``, else to the node after that."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, index = np.full(len(rows), self.base), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                right = rows[index, self.feature[at]] > self.threshold[at]
                at = np.where(self.left[at] < 0, at, self.left[at] + right)
            total += self.value[at]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, label: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: int = 10) -> Trees:
    """Boosted trees for a 0/1 label. Without rows, or with one class only, the score is constant."""
    mean = (label.sum() + 1) / (len(label) + 2)
    base = float(np.log(mean / (1 - mean)))
    flat: list[list[float]] = []
    roots = []
    if len(label) and label.min() < label.max():
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
        binned = np.column_stack([np.searchsorted(cut, c, "left") for cut, c in zip(cuts, rows.T)])
        total = np.full(len(label), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, curve = label - p, np.maximum(p * (1 - p), 1e-6)
            roots.append(len(flat))
            flat.append([0, 0, -1, 0])
            waiting = [(len(flat) - 1, np.arange(len(label)), 0)]
            while waiting:
                node, own, level = waiting.pop()
                g, h = slope[own].sum(), curve[own].sum()
                best = (1e-6, 0, 0)
                for f in range(binned.shape[1]) if level < depth and len(own) >= 2 * least else ():
                    b = binned[own, f]
                    n, gl, hl = (np.cumsum(np.bincount(b, w, bins))[:-1] for w in (None, slope[own], curve[own]))
                    gain = gl ** 2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g ** 2 / (h + 1)
                    gain[(n < least) | (n > len(own) - least)] = 0
                    if gain.max() > best[0]:
                        best = (gain.max(), f, int(gain.argmax()))
                if best[0] > 1e-6:
                    _, f, cut = best
                    flat[node] = [f, cuts[f][cut], len(flat), 0]
                    right = binned[own, f] > cut
                    waiting += [(len(flat), own[~right], level + 1), (len(flat) + 1, own[right], level + 1)]
                    flat += [[0, 0, -1, 0], [0, 0, -1, 0]]
                else:
                    flat[node][3] = rate * g / (h + 1)
                    total[own] += flat[node][3]
    feature, threshold, left, value = np.array(flat or [[0, 0, -1, 0]], float).T
    return Trees(np.array(roots, int), feature.astype(int), threshold, left.astype(int), value, base, depth)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in pieces(batch.column(1)):
            rows = text_statistics(offsets, data)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), pa.array(rows.tolist(), pa.list_(pa.float64()))], ["label", "row"])


def fit_quality(docs: DataFrame, labels: DataFrame, allowed: Column, label: str = "quality", rows: int = TRAINING_ROWS) -> Trees:
    """Trees fitted on at most ``rows`` labelled documents whose doc_id meets ``allowed``."""
    sample = labelled_texts(docs, labels, label, allowed, rows)
    got = sample.select("label", "text").mapInArrow(_statistics, "label int, row array<double>").toPandas()
    got = got.iloc[sorted(range(len(got)), key=lambda i: (list(got["row"].iloc[i]), got["label"].iloc[i]))]  # whatever the order of tasks
    return fit_trees(np.array(got["row"].tolist(), float).reshape(len(got), -1 if len(got) else 0), got["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """(doc_id, score) for each row: how likely the text is good, from 0 to 1. Null texts count as empty; only doc_id and text are read."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(text_statistics(offsets, data)) for _, offsets, data in pieces(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")
