"""Perplexity of texts under an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs. Each shard of the counts is a pair of sorted
arrays in the shared folder, which workers map into memory and search, so no
process holds the model. A word's probability is its discounted share after the
word before it, plus what the discounts left over times its share of distinct
predecessors, plus again what was left over spread evenly over all words and one
unknown word.
"""

from __future__ import annotations

import os
import shutil
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm import words
from adledger.llm.labelled import fold
from adledger.llm.staging import Staging
from adledger.llm.words import U

START, END = U(1), U(2)  # stand for the edges of a text
FOLDS, HELD_OUT = 10, 0
BLOCK_BYTES = 1 << 20  # larger than elsewhere, as each block looks up its distinct words once
SHARD_ROWS = 10_000  # documents whose counts a shard holds on average
HELD_COUNTS = 4_000_000  # counts that a task adds up before it deals them to the shards
COUNTS = "shard long, keys binary, counts binary, threes long, fours long"


class Store:
    """Arrays in a folder that all machines have mounted."""

    def __init__(self, folder: str):
        if "://" in folder and not folder.startswith("file://"):
            raise ValueError(f"a mounted folder is needed to map arrays into memory, not {folder}")
        self.folder = folder.removeprefix("file://").replace("file:", "")

    def save(self, name: str, values: np.ndarray) -> None:
        """Complete or not there at all, whoever else tries to write the same."""
        part = f"{self.folder}/.{name}-{uuid.uuid4().hex}.npy"
        np.save(part, values)
        os.replace(part, f"{self.folder}/{name}.npy")

    def load(self, name: str) -> np.ndarray:
        return _mapped(f"{self.folder}/{name}.npy")


@lru_cache(4096)
def _mapped(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end of the last."""
    return np.append(np.flatnonzero(np.diff(values, prepend=values[:1] - 1)), len(values))


class Table:
    """Counts by key, in shards of sorted keys."""

    def __init__(self, store: Store, name: str, shards: int):
        self.store, self.name, self.shards = store, name, shards

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (words.mix(keys + U(11)) % U(self.shards)).astype(np.int64)

    def find(self, keys: np.ndarray, *columns: str) -> tuple[np.ndarray, ...]:
        """Place in the shard (-1 if absent), then the wanted columns (0 if absent), for each key."""
        shard = self.shard_of(keys)
        order = np.lexsort((keys, shard))
        bounds = _starts(shard[order])
        place, out = np.full(len(keys), -1), [None] * len(columns)
        for first, end in zip(bounds[:-1], bounds[1:]):
            rows, k = order[first:end], int(shard[order[first]])
            held = self.store.load(f"{self.name}-{k}-keys")
            if not len(held):
                continue
            at = np.minimum(np.searchsorted(held, keys[rows]), len(held) - 1)
            hit = held[at] == keys[rows]
            place[rows[hit]] = at[hit]
            for c, column in enumerate(columns):
                values = self.store.load(f"{self.name}-{k}-{column}")
                if out[c] is None:
                    out[c] = np.zeros((len(keys), *values.shape[1:]), np.int64)
                out[c][rows[hit]] = values[at[hit]]
        return place, *(np.zeros(len(keys), np.int64) if o is None else o for o in out)


def _dealt(shard: np.ndarray, keys: np.ndarray, counts: np.ndarray, shards: int, threes: int = 0, fours: int = 0) -> pa.RecordBatch:
    """Sorted keys and their counts as one row for each shard that has any."""
    order = np.argsort(shard, kind="stable")
    bounds = _starts(shard[order])
    parts = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    columns = [pa.array([x[p].tobytes() for p in parts], pa.binary()) for x in (keys, counts)]
    first = lambda n: pa.array(([n] + [0] * len(parts))[: len(parts)], pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(shard[order[bounds[:-1]]], pa.int64()), *columns, first(threes), first(fours)], ["shard", "keys", "counts", "threes", "fours"])


def _added_up(parts, table: Table):
    """Sum up the keys and counts of many blocks of text, so that few rows go to the shards."""

    def dealt() -> pa.RecordBatch:
        keys, counts = _sums(*(np.concatenate(side) for side in zip(*held)))
        return _dealt(table.shard_of(keys), keys, counts.astype(np.uint32), table.shards)

    held, size = [], 0
    for keys, counts in parts:
        held.append((keys, counts))
        size += len(keys)
        if size > HELD_COUNTS:
            yield dealt()
            held, size = [], 0
    if size:
        yield dealt()


def _all_shards(counted: DataFrame, shards: int) -> DataFrame:
    """Add an empty row for each shard, so that one without any count is saved too."""
    return counted.unionByName(counted.sparkSession.range(shards).selectExpr("id shard", "X'' keys", "X'' counts", "0L threes", "0L fours"))


def _merged(table: pa.Table, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a shard in order, and the sums of their counts."""
    join = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
    return _sums(join("keys", np.uint64), join("counts", np.uint32).reshape(-1, width))


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64) if len(keys) else counts.astype(np.int64)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all texts, each as START, its words and END, and the texts' offsets."""
    hashes, rows = words.word_hashes(data, offsets)
    made = np.insert(hashes, np.repeat(rows[1:], 2), np.tile([END, START], len(rows) - 1))
    return np.concatenate([[START], made[:-1]]), rows + 2 * np.arange(len(rows))


def _word_counts(vocabulary: Table):
    def parts(batches):
        for batch in batches:
            for _, _, data, offsets in words.blocks(batch.column(0), 4 * BLOCK_BYTES):
                keys, counts = np.unique(tokens(data, offsets)[0], return_counts=True)
                counts[keys == START] = 0
                yield keys, counts

    return lambda batches: _added_up(parts(batches), vocabulary)


def _save_words(vocabulary: Table):
    def saved(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        shard = table["shard"][0].as_py()
        vocabulary.store.save(f"{vocabulary.name}-{shard}-keys", keys)
        vocabulary.store.save(f"{vocabulary.name}-{shard}-count", counts[:, 0])
        return pa.table({"words": [int((keys != START).sum())], "tokens": [int(counts.sum())]})

    return saved


def _numbered(vocabulary: Table, found: np.ndarray, *columns: str):
    """Each token's number: its shard and place there in 32 bits; 2^32 - 1 if unknown."""
    keys, which = np.unique(found, return_inverse=True)
    place, *values = vocabulary.find(keys, *columns)
    number = np.where(place < 0, (1 << 32) - 1, place * vocabulary.shards + vocabulary.shard_of(keys)).astype(np.uint64)
    return number[which], keys, which, values


def _pairs(numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The pairs that end at each token but START."""
    follows = np.ones(len(numbers), bool)
    follows[rows[:-1]] = False
    at = np.flatnonzero(follows)
    return numbers[at - 1] << U(32) | numbers[at]


def _pair_counts(vocabulary: Table, pairs: Table):
    def parts(batches):
        for batch in batches:
            for _, _, data, offsets in words.blocks(batch.column(0), 4 * BLOCK_BYTES):
                found, starts = tokens(data, offsets)
                yield np.unique(_pairs(_numbered(vocabulary, found)[0], starts), return_counts=True)

    return lambda batches: _added_up(parts(batches), pairs)


def _save_pairs(vocabulary: Table, pairs: Table):
    """Save a shard; its share of each word's pairs goes on: tokens, kinds, ones and twos after it, kinds before it."""

    def saved(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        counts, shard = counts[:, 0], table["shard"][0].as_py()
        pairs.store.save(f"{pairs.name}-{shard}-keys", keys)
        pairs.store.save(f"{pairs.name}-{shard}-count", counts.astype(np.uint32))
        ahead, word = keys >> U(32), np.sort(keys & U(0xFFFFFFFF))
        first = np.flatnonzero(np.append(True, ahead[1:] != ahead[:-1])) if len(keys) else np.zeros(0, np.int64)
        parts = [np.add.reduceat(x.astype(np.int64), first) if len(keys) else first for x in (counts, counts > 0, counts == 1, counts == 2)]
        after = np.stack([*parts, 0 * parts[0]], 1)
        word, before = np.unique(word, return_counts=True)
        numbers = np.concatenate([ahead[first], word])
        stats = np.concatenate([after, before[:, None] * np.array([0, 0, 0, 0, 1])]).astype(np.uint32)
        home = (numbers % U(vocabulary.shards)).astype(np.int64)
        return pa.Table.from_batches([_dealt(home, numbers, stats, vocabulary.shards, int((counts == 3).sum()), int((counts == 4).sum()))])

    return saved


def _save_stats(vocabulary: Table):
    def saved(table: pa.Table) -> pa.Table:
        numbers, stats = _merged(table, 5)
        shard = table["shard"][0].as_py()
        full = np.zeros((len(vocabulary.store.load(f"{vocabulary.name}-{shard}-keys")), 5), np.int64)
        full[(numbers // U(vocabulary.shards)).astype(np.int64)] = stats
        vocabulary.store.save(f"{vocabulary.name}-{shard}-stats", full.astype(np.uint32) if full.max(initial=0) < 1 << 32 else full)
        kinds = {f"b{k}": [int((full[:, 4] == k).sum())] for k in (1, 2, 3, 4)}
        sums = {"ones": full[:, 2], "twos": full[:, 3], "threes": table["threes"].to_numpy(), "fours": table["fours"].to_numpy(), "before": full[:, 4]}
        return pa.table(kinds | {k: [int(v.sum())] for k, v in sums.items()})

    return saved


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more; plain fractions where too few counts are known."""
    if not all((ones, twos, threes)):
        return np.array([0.0, 0.5, 1.0, 1.5])
    share = ones / (ones + 2 * twos)
    found = [0.0, 1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes]
    return np.array([0.0, *(min(max(d, 0.05), k) for k, d in enumerate(found[1:], 1))])


def _scored(vocabulary: Table, pairs: Table, totals: dict):
    def rows(batches):
        off_pair = discounts(*(totals[k] for k in ("ones", "twos", "threes", "fours")))
        off_word = discounts(*(totals[f"b{k}"] for k in (1, 2, 3, 4)))
        size, before = totals["words"] + 1, max(1, totals["before"])
        spare = sum(off_word[k] * totals[f"b{k}"] for k in (1, 2)) + off_word[3] * (totals["kinds"] - totals["b1"] - totals["b2"])
        spare = spare / before if totals["before"] else 1.0
        for batch in batches:
            out, at = [], 0
            for first, end, data, offsets in words.blocks(batch.column(1), BLOCK_BYTES):
                found, starts = tokens(data, offsets)
                numbers, keys, which, (count, stats) = _numbered(vocabulary, found, "count", "stats")
                stats = stats.reshape(len(keys), -1)
                stats = stats if stats.shape[1] == 5 else np.zeros((len(keys), 5), np.int64)
                seen = stats[:, 4]
                share = (seen - off_word[np.minimum(seen, 3)]) / before + spare / size
                total = np.maximum(1, stats[:, 0])
                rest = off_pair[1] * stats[:, 2] + off_pair[2] * stats[:, 3] + off_pair[3] * (stats[:, 1] - stats[:, 2] - stats[:, 3])
                rest = np.where(stats[:, 0] > 0, rest / total, 1.0)
                base = np.log10((count + 0.1) / (totals["tokens"] + 0.1 * size))
                follows = np.ones(len(found), bool)
                follows[starts[:-1]] = False
                here = np.flatnonzero(follows)
                word, ahead = which[here], which[here - 1]
                held = pairs.find(_pairs(numbers, starts), "count")[1].astype(np.int64)
                chance = (held - off_pair[np.minimum(held, 3)]) / total[ahead] + rest[ahead] * share[word]
                text = np.repeat(np.arange(end - first), np.diff(starts) - 1)
                sums = [np.bincount(text, x, end - first) for x in (count[word] > 0, base[word], np.log10(chance))]
                n = np.diff(starts) - 1
                columns = [batch.column(0).slice(at, end - first), pa.array(n), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]
                out.append(pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "base_score", "score"]))
                at += end - first
            yield from out

    return rows


def text_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` by a model of those for which ``learn`` holds.

    Tokens are words with A-Z lower-cased, then one end of text; a null text is
    an end alone. Returns id_col, n_tokens, n_known (tokens that the model has
    seen), train_tokens, base_score (log10 probability by single words with
    0.1 added to each count) and score (log10 probability by the model).
    """
    staging = Staging(docs.sparkSession, "kneser-ney")
    store = Store(f"{staging.folder}/model")
    os.makedirs(store.folder)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    seen = docs.where(learn).select(F.col(text_col).alias("text"))
    shards = docs.count() // SHARD_ROWS + 1
    vocabulary, pairs = Table(store, "words", shards), Table(store, "pairs", shards)
    counted = _all_shards(seen.mapInArrow(_word_counts(vocabulary), COUNTS), shards).groupBy("shard").applyInArrow(_save_words(vocabulary), "words long, tokens long")
    totals = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted.columns)).first().asDict()
    if totals["tokens"]:
        counted = _all_shards(seen.mapInArrow(_pair_counts(vocabulary, pairs), COUNTS), shards)
        counted = _all_shards(counted.groupBy("shard").applyInArrow(_save_pairs(vocabulary, pairs), COUNTS), shards)
        names = ["b1", "b2", "b3", "b4", "ones", "twos", "threes", "fours", "before"]
        counted = counted.groupBy("shard").applyInArrow(_save_stats(vocabulary), ", ".join(f"{n} long" for n in names))
        totals |= counted.agg(*(F.sum(c).alias(c) for c in names)).first().asDict()
    else:
        totals |= dict.fromkeys(["b1", "b2", "b3", "b4", "ones", "twos", "threes", "fours", "before"], 0)
        for k in range(shards):
            store.save(f"words-{k}-keys", np.zeros(0, np.uint64))
            store.save(f"pairs-{k}-keys", np.zeros(0, np.uint64))
    totals["kinds"] = totals["words"]
    kind = named.schema["id"].dataType.simpleString()
    scores = named.mapInArrow(_scored(vocabulary, pairs, totals), f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    scores = staging.keep(scores, "scores")
    shutil.rmtree(store.folder)
    return scores.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Scores of all texts; a tenth of the ids is held out of the model."""
    out = text_scores(docs, fold("doc_id", FOLDS) != HELD_OUT)
    return out.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
