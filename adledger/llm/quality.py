"""Text quality by a support vector machine on naive Bayes features.

A text is the set of its words, word pairs, the first and last three bytes of its
words, and whether a word stands three times in a row. Each indicator is scaled by the log ratio of its frequency in the two
classes, and a linear model with hinge loss is fitted to these by dual coordinate
descent. Scoring adds up one weight for each distinct feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm import words
from adledger.llm.labelled import calibrate, fold, sample, sigmoid
from adledger.llm.words import U

BUCKETS = 1 << 18
PER_CLASS = 4_000
THRESHOLD = 0.7
FOLDS, HELD_OUT = 4, 2
EDGE = 3
SHORT = 128


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct feature numbers of each row of each block, and the rows' offsets."""
    for first, end, data, offsets in words.blocks(column):
        starts, ends, rows = words.word_spans(data, offsets)
        running = words.running_hash(data, words.BYTE_VALUES)
        whole = words.span_hashes(running, starts, ends)
        head = words.span_hashes(running, starts, np.minimum(starts + EDGE, ends)) ^ U(1)
        tail = words.span_hashes(running, np.maximum(ends - EDGE, starts), ends) ^ U(2)
        pair = words.mix(whole[:-1] * U(3) + whole[1:]) if len(whole) else whole
        row = np.repeat(np.arange(end - first), np.diff(rows))
        same = row[1:] == row[:-1]
        again = np.flatnonzero(same & (whole[1:] == whole[:-1]))
        thrice = again[1:][np.diff(again) == 1]
        found = np.concatenate([whole, words.mix(head), words.mix(tail), pair[same], np.zeros(len(thrice), np.uint64)]) >> U(46)
        keys = np.concatenate([row, row, row, row[1:][same], row[thrice]]) * BUCKETS + found.astype(np.int64)
        keys.sort()
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        yield keys % BUCKETS, np.searchsorted(keys, np.arange(end - first + 1) * BUCKETS)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def length(features: np.ndarray) -> np.ndarray:
    """What a text's sum is divided by; short texts, which show little, stay near the bias."""
    return np.maximum(SHORT, features) ** 0.5


def fit(sets: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 10) -> np.ndarray:
    """A weight for each feature and, last, the bias."""
    counts = np.ones((2, BUCKETS))
    for found, label in zip(sets, labels):
        counts[label, found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scaled = [np.append(ratio[s] / length(len(s)), 1.0) for s in sets]
    sets = [np.append(s, BUCKETS) for s in sets]
    norms = np.array([x @ x for x in scaled])
    signs, weights, alpha = np.where(labels == 1, 1.0, -1.0), np.zeros(BUCKETS + 1), np.zeros(len(sets))
    most = cost * len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))[labels]
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for k in order.permutation(len(sets)):
            slope = signs[k] * (weights[sets[k]] @ scaled[k]) - 1
            new = min(max(alpha[k] - slope / norms[k], 0.0), most[k])
            if new != alpha[k]:
                weights[sets[k]] += (new - alpha[k]) * signs[k] * scaled[k]
                alpha[k] = new
    weights[:-1] *= ratio
    return weights


def margins(weights: np.ndarray, found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _sums(weights[found], offsets) / length(np.diff(offsets)) + weights[-1]


def train(texts: pa.Array, labels: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Weights, and the slope and offset that turn margins into probabilities."""
    sets = [found[a:b] for found, offsets in features(texts) for a, b in zip(offsets[:-1], offsets[1:])]
    apart = np.arange(len(sets)) % 4 == 0
    if len(np.unique(labels[~apart])) < 2:
        return np.zeros(BUCKETS + 1), 1.0, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    weights = fit([s for s, a in zip(sets, apart) if not a], labels[~apart])
    judged = np.array([weights[s].sum() / length(len(s)) + weights[-1] for s in sets])
    return weights, *calibrate(judged[apart], labels[apart], totals)


def score(column: pa.Array, fitted: tuple[np.ndarray, float, float]) -> np.ndarray:
    weights, slope, offset = fitted
    found = [sigmoid(slope * margins(weights, *block) + offset) for block in features(column)]
    return np.concatenate(found) if found else np.zeros(0)


def _scores(model):
    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1), model.value))], ["id", "score"])

    return rows


def _good(model, text_col: str, least: float):
    def rows(batches):
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column(text_col), model.value) >= least))

    return rows


def _learned(docs: DataFrame, labels: DataFrame, learn: Column, per_class: int, id_col: str, text_col: str):
    weights, slope, offset = train(*sample(docs, labels, "quality", per_class, learn, id_col, text_col))
    return docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), slope, offset))


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, per_class: int = PER_CLASS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that a text is of good quality: id_col and score for every row.

    ``labels`` has id_col and quality (1 good, 0 bad, else unknown); the model
    learns from about ``per_class`` rows of each class for which ``learn``
    holds. It sees nothing but texts. A null text counts as empty and gets the
    score of a text without features. Without both labels all scores are equal.
    """
    model = _learned(docs, labels, learn, per_class, id_col, text_col)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(_scores(model), f"id {kind}, score double").withColumnRenamed("id", id_col)


def judged_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores with a quarter of the ids held out of learning; good from ``THRESHOLD`` on."""
    scores = quality_scores(docs, labels, fold("doc_id", FOLDS) != HELD_OUT)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", predicted)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = THRESHOLD, per_class: int = PER_CLASS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose texts score ``least`` or more, with all their columns."""
    model = _learned(docs, labels, fold(id_col, FOLDS) != HELD_OUT, per_class, id_col, text_col)
    return docs.mapInArrow(_good(model, text_col, least), docs.schema)
