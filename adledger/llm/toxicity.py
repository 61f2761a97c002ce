"""Toxicity by a bidirectional gated recurrent network with attention.

Every word enters as the sum of a word vector and of vectors for its first and
last characters, so new forms of a known word are recognised. Two recurrent
layers read a window of words from both ends, attention pools their states, and
a logistic unit judges the window. All windows of a text are scored, each half
over the last; the worst one decides. The network is trained here with numpy.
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

WINDOW, STEP = 32, 16
SIZE, HIDDEN = 12, 8
WORDS, CHARS = 1 << 15, 1 << 14
PER_CLASS = 1_500
THRESHOLD = 0.5
FOLDS, HELD_OUT = 5, 0
PAD = WORDS + CHARS
BLOCK = 1 << 19


def inputs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the vector table for each word (itself, three beginnings, one end), and the texts' offsets."""
    starts, ends, rows = words.word_spans(data, offsets)
    running = words.running_hash(data)
    spans = [(starts, ends), *((starts, np.minimum(starts + k, ends)) for k in (3, 4, 5)), (np.maximum(ends - 3, starts), ends)]
    found = [words.span_hashes(running, a, b) for a, b in spans]
    ids = [(found[0] % U(WORDS)).astype(np.int32)]
    ids += [(words.mix(h + U(k)) % U(CHARS)).astype(np.int32) + WORDS for k, h in enumerate(found[1:], 1)]
    return np.stack(ids, 1) if len(starts) else np.zeros((0, 5), np.int32), rows


def windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of each window; one at least for each text."""
    counts = np.diff(rows)
    number = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(counts)), number)
    first = words.gather(np.zeros(len(counts), np.int64), number) * STEP
    return first + rows[:-1][text], np.minimum(WINDOW, counts[text] - first), text


def embed(model: dict, ids: np.ndarray) -> np.ndarray:
    """The sum of the vectors of each word's five inputs."""
    out = model["table"][ids[..., 0]]
    for k in range(1, ids.shape[-1]):
        out += model["table"][ids[..., k]]
    return out


def start(rng: np.random.Generator) -> dict[str, np.ndarray]:
    near = lambda *shape: (rng.normal(size=shape) / shape[0] ** 0.5).astype(np.float32)
    model = {"table": (rng.normal(size=(PAD + 1, SIZE)) * 0.05).astype(np.float32), "look": near(2 * HIDDEN, HIDDEN), "ask": near(HIDDEN), "out": near(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    for side in "fb":
        model |= {f"in_{side}": near(SIZE, 3 * HIDDEN), f"own_{side}": near(HIDDEN, 3 * HIDDEN), f"add_{side}": np.zeros(3 * HIDDEN, np.float32)}
    return model


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def read(side: str, given: np.ndarray, there: np.ndarray, model: dict, keep: list | None = None) -> np.ndarray:
    """States of one recurrent layer: ``given`` has the projected inputs, step by window; padding keeps the state."""
    h, own = np.zeros((given.shape[1], HIDDEN), np.float32), model[f"own_{side}"]
    out = np.empty((*given.shape[:2], HIDDEN), np.float32)
    steps = range(len(given)) if side == "f" else range(len(given) - 1, -1, -1)
    for t in steps:
        gates = _gate(given[t, :, : 2 * HIDDEN] + h @ own[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        z = z * there[t, :, None]
        new = np.tanh(given[t, :, 2 * HIDDEN :] + (r * h) @ own[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((t, h, z, r, new))
        h = h + z * (new - h)
        out[t] = h
    return out


def judge(model: dict, given: dict[str, np.ndarray], there: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """The logit of each window."""
    states = np.concatenate([read(s, given[s], there, model, None if keep is None else keep.setdefault(s, [])) for s in "fb"], 2)
    looked = np.tanh(states @ model["look"])
    weight = np.exp(looked @ model["ask"]) * there + 1e-9
    weight /= weight.sum(0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    if keep is not None:
        keep |= {"states": states, "looked": looked, "weight": weight, "pooled": pooled}
    return pooled @ model["out"] + model["bias"]


def slopes(model: dict, ids: np.ndarray, there: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the mean log loss over windows; ids are step by window by 5."""
    vectors, keep = embed(model, ids), {}
    given = {s: vectors @ model[f"in_{s}"] + model[f"add_{s}"] for s in "fb"}
    error = ((sigmoid(judge(model, given, there, keep)) - labels) / len(labels)).astype(np.float32)
    states, looked, weight = keep["states"], keep["looked"], keep["weight"]
    g = {"out": error @ keep["pooled"], "bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * model["out"]
    d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
    d_score = weight * (d_weight - (weight * d_weight).sum(0))
    d_looked = d_score[..., None] * model["ask"] * (1 - looked**2)
    g |= {"ask": np.einsum("tb,tbh->h", d_score, looked), "look": np.einsum("tbi,tbj->ij", states, d_looked)}
    d_states = weight[..., None] * d_pooled + d_looked @ model["look"].T
    d_vectors = np.zeros_like(vectors)
    for k, s in enumerate("fb"):
        own, d_own, d_h = model[f"own_{s}"], np.zeros_like(model[f"own_{s}"]), np.zeros((len(labels), HIDDEN), np.float32)
        d_given = np.empty_like(given[s])
        for t, h, z, r, new in reversed(keep[s]):
            d_h = d_h + d_states[t, :, k * HIDDEN : (k + 1) * HIDDEN]
            d_new = d_h * z * (1 - new**2)
            d_z = d_h * (new - h) * z * (1 - z) * there[t, :, None]
            d_rh = d_new @ own[:, 2 * HIDDEN :].T
            d_r = d_rh * h * r * (1 - r)
            d_gates = np.concatenate([d_z, d_r], 1)
            d_own[:, : 2 * HIDDEN] += h.T @ d_gates
            d_own[:, 2 * HIDDEN :] += (r * h).T @ d_new
            d_given[t] = np.concatenate([d_gates, d_new], 1)
            d_h = d_h * (1 - z) + d_rh * r + d_gates @ own[:, : 2 * HIDDEN].T
        g |= {f"own_{s}": d_own, f"in_{s}": np.einsum("tbi,tbj->ij", vectors, d_given), f"add_{s}": d_given.sum((0, 1))}
        d_vectors += d_given @ model[f"in_{s}"].T
    return g, d_vectors


def window_inputs(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.arange(WINDOW)[:, None]
    there = steps < size
    return np.where(there[..., None], ids[np.minimum(first + steps, max(len(ids) - 1, 0))] if len(ids) else PAD, PAD), there.astype(np.float32)


def logits(model: dict, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The highest logit of each text's windows."""
    first, size, text = windows(rows)
    vectors = np.concatenate([embed(model, ids), np.zeros((1, SIZE), np.float32)])
    given = {s: vectors @ model[f"in_{s}"] + model[f"add_{s}"] for s in "fb"}
    worst, steps = np.full(len(rows) - 1, -np.inf), np.arange(WINDOW)[:, None]
    for k in range(0, len(first), 4096):
        part = slice(k, k + 4096)
        at = np.minimum(first[part] + steps, len(ids))
        there = (steps < size[part]).astype(np.float32)
        np.maximum.at(worst, text[part], judge(model, {s: given[s][at] for s in "fb"}, there))
    return worst


def train(texts: pa.Array, labels: np.ndarray, totals: np.ndarray, rounds: int = 5, rate: float = 0.01) -> tuple[dict, float, float]:
    """Fit the network to texts labelled as wholes.

    Before each round, the windows that speak most for a text's label stand for
    it: the worst one, by the network or at first by the log ratio of its
    words' frequencies, and for clean texts also a random one.
    """
    rng = np.random.default_rng(0)
    model, parts, bounds, sizes = start(rng), [], [], [0]
    for _, _, data, offsets in words.blocks(texts):
        ids, rows = inputs(data, offsets)
        parts.append(ids)
        bounds.append(rows)
        sizes += (rows[1:] + sum(map(len, parts[:-1]))).tolist()
    if len(np.unique(labels)) < 2:
        model["out"][:] = 0
        return model, 1.0, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    ids, rows = np.concatenate(parts), np.array(sizes)
    # A fifth of the texts only shows what the network's logits mean for unseen
    # ones; with few texts, all are needed to learn from.
    apart = (np.arange(len(labels)) % 5 == 0) & (len(labels) >= 1_000)
    apart &= len(np.unique(labels[apart])) == len(np.unique(labels[~apart])) == 2
    first, size, text = windows(rows)
    first, size, text = (x[~apart[text]] for x in (first, size, text))
    owner = np.repeat(np.arange(len(labels)), np.diff(rows))
    counts = np.ones((2, PAD + 1))
    for column in ids.T:
        pairs = np.unique((owner * np.int64(PAD + 1) + column)[~apart[owner]])
        np.add.at(counts, (labels[pairs // (PAD + 1)], pairs % (PAD + 1)), 1)
    ratio = np.log(counts[1] / (labels.sum() + 2)) - np.log(counts[0] / ((labels == 0).sum() + 2))
    model["table"][:, 0] = 0.3 * ratio
    model["table"][PAD] = 0
    total = np.concatenate([[0.0], np.cumsum(np.maximum(ratio[ids].mean(1), 0) ** 2)])
    speaks = total[first + size] - total[first]
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.items() if k != "table"}
    pace, count = np.full(PAD + 1, 1e-8, np.float32), 0
    batch = int(np.clip(len(labels) // 16, 16, 256))
    for turn in range(rounds):
        if turn:
            speaks = np.concatenate([_window_logits(model, ids, first[k : k + 4096], size[k : k + 4096]) for k in range(0, len(first), 4096)])
        order = np.lexsort((speaks, text))
        worst = order[np.append(np.flatnonzero(np.diff(text[order])), len(order) - 1)]
        others = rng.permutation(np.flatnonzero(labels[text] == 0))[: len(labels)]
        used = rng.permutation(np.concatenate([worst, others]))
        for k in range(0, len(used), batch):
            part = used[k : k + batch]
            wanted, there = window_inputs(ids, first[part], size[part])
            g, d_vectors = slopes(model, wanted, there, labels[text[part]])
            count += 1
            for name, slope in g.items():
                m, v = moments[name]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                model[name] -= rate * (m / (1 - 0.9**count)) / (np.sqrt(v / (1 - 0.999**count)) + 1e-8)
            rowsum = (d_vectors**2).mean(2)
            for column in np.moveaxis(wanted, 2, 0):
                np.add.at(pace, column, rowsum)
            for column in np.moveaxis(wanted, 2, 0):
                np.subtract.at(model["table"], column, rate * d_vectors / np.sqrt(pace[column])[..., None])
            model["table"][PAD] = 0
    judged = np.concatenate([logits(model, *part) for part in zip(parts, bounds)])
    shown = apart if apart.any() else ~apart
    return model, *calibrate(judged[shown], labels[shown], totals)


def _window_logits(model: dict, ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    wanted, there = window_inputs(ids, first, size)
    vectors = embed(model, wanted)
    return judge(model, {s: vectors @ model[f"in_{s}"] + model[f"add_{s}"] for s in "fb"}, there)


def score(column: pa.Array, fitted: tuple[dict, float, float]) -> Iterator[np.ndarray]:
    model, slope, offset = fitted
    for _, _, data, offsets in words.blocks(column, BLOCK):
        yield sigmoid(slope * logits(model, *inputs(data, offsets)) + offset)


def _scores(model):
    def rows(batches):
        for batch in batches:
            found = list(score(batch.column(1), model.value))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found) if found else np.zeros(0))], ["id", "score"])

    return rows


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, per_class: int = PER_CLASS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that a text is toxic: id_col and score for every row.

    ``labels`` has id_col and toxic (1 toxic, 0 clean, else unknown); the
    network learns from about ``per_class`` rows of each class for which
    ``learn`` holds. Null and empty texts are one empty window. Without both
    labels all scores are equal.
    """
    fitted = train(*sample(docs, labels, "toxic", per_class, learn, id_col, text_col))
    model = docs.sparkSession.sparkContext.broadcast(fitted)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(_scores(model), f"id {kind}, score double").withColumnRenamed("id", id_col)


def judged_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores with a fifth of the ids held out of learning; toxic from ``THRESHOLD`` on."""
    scores = toxicity_scores(docs, labels, fold("doc_id", FOLDS) != HELD_OUT)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", predicted)
