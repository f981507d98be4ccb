"""Toxicity scores by a small convolutional network over hashed words, written in numpy.

A word is the sum of three learned vectors: one for the whole word and two for
its first bytes, so that inflected forms of a rare word count together. Filters
one, two and three words wide pass over the text, each keeps its strongest
answer, and a logistic layer turns these into a score. The largest answer is
found in any place of a text of any length, so whole texts are read.

The language of a document is never an input. It only sets the threshold at
which a score leads to rejection, chosen per language on rows kept from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import _LOWER, Hashed, mix, pieces, word_spans
from .labelled import labelled_texts, one_label

#: Labelled documents that a model is fitted on at most.
TRAINING_ROWS = 12_000
#: Scores are counted in so many equal bins to choose a threshold.
_BINS = 1_000
_BUCKETS, _SIZE, _FILTERS, _WIDTHS = 1 << 14, 12, 8, (1, 2, 3)
_STARTS = (4, 6)
_GAP = max(_WIDTHS) - 1


def word_buckets(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(three buckets for each word, number of words before each text)."""
    start, end, bounds = word_spans(offsets, data)
    hashed = Hashed(_LOWER[data])
    found = [mix(hashed.between(start, np.minimum(start + n, end)) + np.uint64(n)) for n in (*_STARTS, 1 << 40)]
    return np.column_stack(found).astype(np.int64) & (_BUCKETS - 1), bounds


@dataclass
class Network:
    vectors: np.ndarray
    filters: list[np.ndarray]
    shift: np.ndarray
    weights: np.ndarray
    base: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def answers(self, buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(strongest answer of each filter in each text, where it was). Texts are kept apart by empty words."""
        texts = len(bounds) - 1
        place = np.arange(len(buckets)) + _GAP * np.repeat(np.arange(texts), np.diff(bounds))
        words = np.zeros((len(buckets) + _GAP * (texts + 1), _SIZE), np.float32)
        words[place] = self.vectors[buckets[:, 0]] + self.vectors[buckets[:, 1]] + self.vectors[buckets[:, 2]]
        n, starts = len(words) - _GAP, bounds[:-1] + _GAP * np.arange(texts)
        out = np.concatenate([sum(words[j:j + n] @ f[j] for j in range(len(f))) for f in self.filters], axis=1)
        return np.maximum.reduceat(out, starts, axis=0), out

    def score(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if len(bounds) < 2:
            return np.zeros(0)
        best = np.maximum(self.answers(buckets, bounds)[0] + self.shift, 0)
        return 1 / (1 + np.exp(-np.clip(best @ self.weights + self.base, -30, 30).astype(float)))


def fit_network(texts: list[np.ndarray], label: np.ndarray, rounds: int = 8, rate: float = 0.05, batch: int = 64, seed: int = 5) -> Network:
    """A network for a 0/1 label; ``texts`` are the buckets of their words. Adagrad on batches, both classes with equal weight."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (_BUCKETS, _SIZE)).astype(np.float32),
                  [rng.normal(0, 0.3, (w, _SIZE, _FILTERS)).astype(np.float32) for w in _WIDTHS],
                  np.zeros(len(_WIDTHS) * _FILTERS, np.float32), rng.normal(0, 0.3, len(_WIDTHS) * _FILTERS).astype(np.float32), 0.0)
    if not len(label) or label.min() == label.max():
        net.weights[:] = 0
        net.base = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
        return net
    importance = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    seen = {"vectors": np.full(_BUCKETS, 1e-4), "weights": 1e-4, "shift": 1e-4, "base": 1e-4, "filters": [np.full(f.shape, 1e-4, np.float32) for f in net.filters]}
    for _ in range(rounds):
        order = rng.permutation(len(label))
        for own in np.array_split(order, -(-len(order) // batch)):
            buckets = np.concatenate([texts[i] for i in own])
            bounds = np.cumsum([0, *(len(texts[i]) for i in own)])
            best, every = net.answers(buckets, bounds)
            active = np.maximum(best + net.shift, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ net.weights + net.base, -30, 30)))
            slope = ((p - label[own]) * importance[own] / len(own)).astype(np.float32)
            back = slope[:, None] * net.weights * (active > 0) * (abs(p - label[own]) > 0.02)[:, None]  # the rest is learned
            g_weights, g_shift, g_base = active.T @ slope, back.sum(0), float(slope.sum())
            starts = bounds[:-1] + _GAP * np.arange(len(own))
            ids, slopes, g_filters = [], [], [np.zeros_like(f) for f in net.filters]
            for t, s in enumerate(starts):
                n = bounds[t + 1] - bounds[t]
                used = np.flatnonzero(back[t]) if n else ()
                if len(used):
                    where = every[s:s + n, used].argmax(0)
                    for f, at in zip(used, where):
                        which, k = divmod(int(f), _FILTERS)
                        for j in range(min(_WIDTHS[which], n - at)):
                            b = buckets[bounds[t] + at + j]
                            g_filters[which][j, :, k] += back[t, f] * net.vectors[b].sum(0)
                            ids.append(b)
                            slopes.append(back[t, f] * net.filters[which][j, :, k])
            if ids:
                ids, slopes = np.array(ids).ravel(), np.repeat(np.array(slopes), 3, axis=0)
                rows, at = np.unique(ids, return_inverse=True)
                total = np.zeros((len(rows), _SIZE), np.float32)
                np.add.at(total, at, slopes)
                seen["vectors"][rows] += (total ** 2).mean(1)
                net.vectors[rows] -= (rate * total / np.sqrt(seen["vectors"][rows])[:, None]).astype(np.float32)
            for f, g, s in zip(net.filters, g_filters, seen["filters"]):
                s += g ** 2
                f -= rate * g / np.sqrt(s)
            seen["weights"] = seen["weights"] + g_weights ** 2
            seen["shift"] = seen["shift"] + g_shift ** 2
            seen["base"] += g_base ** 2
            net.weights -= (rate * g_weights / np.sqrt(seen["weights"])).astype(np.float32)
            net.shift -= (rate * g_shift / np.sqrt(seen["shift"])).astype(np.float32)
            net.base -= rate * g_base / seen["base"] ** 0.5
    return net


def best_threshold(toxic: np.ndarray, clean: np.ndarray) -> float:
    """The threshold with the fewest errors, by the number of texts in each bin of scores; of equal ones, the nearest to 0.5."""
    if not toxic.sum() or not clean.sum():
        return 0.5
    cuts = np.arange(_BINS + 1) / _BINS
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    return float(min(zip(errors, abs(cuts - 0.5), cuts))[2])


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in pieces(batch.column(1)):
            buckets, bounds = word_buckets(offsets, data)
            codes = [buckets[a:b].astype(np.int16).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(codes)), pa.array(codes, pa.binary()), batch.column(2).slice(first, len(codes))],
                                             ["label", "codes", "doc_id"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column, label: str = "toxic", rows: int = TRAINING_ROWS) -> Network:
    """A network fitted on at most ``rows`` labelled documents whose doc_id meets ``allowed``.

    A fifth of the allowed documents is kept from training. These and all that
    exceed ``rows`` set the thresholds.
    """
    taught = allowed & (F.pmod(F.xxhash64("doc_id", F.lit("threshold")), F.lit(5)) != 4)
    got = labelled_texts(docs, labels, label, taught, rows).select("label", "text", "doc_id").mapInArrow(
        _coded, "label int, codes binary, doc_id long").toPandas()
    got = got.sort_values(["codes", "label"], ignore_index=True)  # whatever the order of tasks
    net = fit_network([np.frombuffer(c, np.int16).reshape(-1, 3) for c in got["codes"]], got["label"].to_numpy(float))
    if "lang" not in docs.columns:
        return net
    # Texts are scored where they are read; only ids, languages and scores meet the labels.
    seen = docs.sparkSession.createDataFrame([(int(i),) for i in got["doc_id"].unique()], "doc_id long")
    others = one_label(labels, label, allowed).join(F.broadcast(seen), "doc_id", "left_anti")
    scored = with_toxicity(docs.where(allowed & F.col("lang").isNotNull()).select("doc_id", "lang", "text"), net).select("doc_id", "lang", "score")
    counts = (scored.join(others, "doc_id").groupBy("lang", "label", F.least(F.floor(F.col("score") * _BINS), F.lit(_BINS - 1)).alias("bin")).count().collect())
    found = {lang: np.zeros((2, _BINS), int) for lang in {r["lang"] for r in counts}}
    for lang, toxic, at, n in counts:
        found[lang][int(toxic > 0), at] += n
    net.thresholds = {lang: best_threshold(toxic, clean) for lang, (clean, toxic) in found.items()}
    return net


def score_toxicity(docs: DataFrame, model: Network) -> DataFrame:
    """(doc_id, score) for each row: how likely the text is toxic, from 0 to 1. Null texts count as empty; only doc_id and text are read."""
    return with_toxicity(docs.select("doc_id", "text"), model).select("doc_id", "score")


def with_toxicity(docs: DataFrame, model: Network, name: str = "score") -> DataFrame:
    """``docs`` with the score in a column ``name``; an existing column of that name is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name).withColumn("text", F.col("text").cast("string"))
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(*word_buckets(offsets, data)) for _, offsets, data in pieces(batch.column(at), 1 << 19)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], [*batch.schema.names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)


def threshold(model: Network, lang: str = "lang") -> Column:
    """The score from which a document of this language counts as toxic; 0.5 for languages without a threshold."""
    out = F.lit(0.5)
    for name, own in sorted(model.thresholds.items()):
        out = F.when(F.col(lang) == name, own).otherwise(out)
    return out
