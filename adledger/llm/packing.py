"""Packing documents into token sequences with related texts side by side.

A document fills as many whole sequences as it can. What is left of it is placed
through an inverted index over the tokens of whole documents, in shards of bounded
size; related documents go to the same shard, however many there are. Each piece in
turn is the seed of a sequence: BM25 ranks the unused pieces of its shard, and the
best fill the room that is left, copies of what the sequence holds only after all
others. The last of them is cut to fit and its rest becomes
the next seed, so only the end of a shard is short; that end is cut at powers
of two.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm import words
from adledger.llm.related import related_groups
from adledger.llm.staging import Staging

LENGTH = 1024
ROWS_PER_SHARD = 1_500
MANY_COPIES = 16  # part of a shard that copies of one text may take up
RANKS_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
K1, B = 1.2, 0.75
URGENT = 0.7  # part of the sequences to come that a text's copies would take
LAST_CHOICE, GONE = -1, -2  # scores of copies and of used pieces; all others are 0 at least
BLOCK = 1 << 19

# A token never holds a space with text before it. Space may only be cut from
# what precedes it if no white space beyond ASCII can follow: first bytes C2, E1, E2, E3.
OPENS = ~words.IS_SPACE
OPENS[[0xC2, 0xE1, 0xE2, 0xE3, 0, 28, 29, 30, 31]] = False

REMEMBERED = 1 << 21


class Encoder:
    """Encodes parts of texts, and remembers their token ids by fingerprint.

    Once it holds more than ``REMEMBERED`` ids it starts anew, so its memory is
    bounded whatever the texts hold. ``added`` are texts that are one token each.
    """

    def __init__(self, ranks: bytes, added: tuple[tuple[str, int], ...] = ()):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.tokens = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=dict(added))
        self.added = [text.encode() for text, _ in added]
        # Space before such a text ends there, so it may not be cut.
        self.opens = OPENS.copy()
        self.opens[[text[0] for text in self.added]] = False
        self.forget()

    def with_added(self, text: str) -> list[int]:
        return self.tokens.encode(text, allowed_special="all")

    def forget(self) -> None:
        self.known, self.starts, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, parts: list[bytes], ids_of: Callable[[str], list[int]]) -> None:
        """Encode ``parts``; their ``hashes`` are sorted and not known yet."""
        found = [ids_of(part.decode("utf-8", "replace")) for part in parts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all spans of ``data`` one after another, and the number of ids of each."""
        if len(self.ids) > REMEMBERED:
            self.forget()
        hashes, first, which = np.unique(words.span_hashes(words.running_hash(data, words.BYTE_VALUES), starts, ends), return_index=True, return_inverse=True)
        new = np.searchsorted(self.known, hashes) == np.searchsorted(self.known, hashes, "right")
        if new.any():
            raw, first = data.tobytes(), first[new]
            ids_of = self.with_added if any(text in raw for text in self.added) else self.tokens.encode_ordinary
            self.learn(hashes[new], [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], ids_of)
        at = np.searchsorted(self.known, hashes)[which]
        lengths = self.sizes[at]
        return self.ids[words.gather(self.starts[at], lengths)], lengths


@lru_cache(1)
def encoder(ranks: bytes, added: tuple[tuple[str, int], ...]) -> Encoder:
    """The encoder of this process, which serves many tasks."""
    return Encoder(ranks, added)


def encode(data: np.ndarray, offsets: np.ndarray, tokens: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows of a block, each row ended by ``END_ID``, and the rows' offsets.

    Texts are cut before single spaces, and each distinct part is encoded once.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[: len(data) - 1] = (data[:-1] == 32) & tokens.opens[data[1:]]
    cut[offsets] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    ids, lengths = tokens.encode(data, starts, np.append(starts[1:], len(data))[: len(starts)])
    bounds = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
    return np.insert(ids, bounds[1:], END_ID), bounds + np.arange(len(bounds))


def _tokenised(vocabulary, length: int):
    """Per document: tokens, checksums of the sequences that it fills, and the ids left over.

    One that fills a sequence also has its distinct ids and their counts.
    """

    def rows(batches):
        tokens = encoder(*vocabulary.value)
        for batch in batches:
            at = 0
            for first, end, data, offsets in words.blocks(batch.column(1), BLOCK):
                ids, bounds = encode(data, offsets, tokens)
                sums, rest, terms, counts = [], [], [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    whole = (b - a) // length
                    sums.append([zlib.crc32(ids[a + k * length : a + (k + 1) * length]) for k in range(whole)])
                    rest.append(ids[a + whole * length : b].tobytes())
                    held, times = np.unique(ids[a:b], return_counts=True) if whole else (None, None)
                    terms.append(held.tobytes() if whole else None)
                    counts.append(times.astype(np.uint32).tobytes() if whole else None)
                n = end - first
                columns = [batch.column(0).slice(at, n), batch.column(2).slice(at, n), pa.array(np.diff(bounds)), pa.array(sums, pa.list_(pa.int64()))]
                columns += [pa.array(x, pa.binary()) for x in (rest, terms, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "copy", "tokens", "whole", "rest", "terms", "counts"])
                at += n

    return rows


class Index:
    """BM25 over the documents of one shard; terms are token ids.

    Each document is given by its ids, or by its distinct ids and their counts.
    """

    def __init__(self, documents: list[tuple[np.ndarray, np.ndarray | None]]):
        n = len(documents)
        sizes = np.array([len(ids) if counts is None else counts.sum() for ids, counts in documents])

        def keys_of(some: list[int]) -> np.ndarray:
            held = [documents[k][0] for k in some]
            return np.repeat(some, [len(ids) for ids in held]).astype(np.int64) << 32 | np.concatenate([np.zeros(0, np.int64), *held]).astype(np.int64)

        counted = [k for k, (_, counts) in enumerate(documents) if counts is not None]
        keys, tf = np.unique(keys_of([k for k, (_, counts) in enumerate(documents) if counts is None]), return_counts=True)
        if counted:
            keys, tf = np.append(keys, keys_of(counted)), np.concatenate([tf, *(documents[k][1] for k in counted)])
            order = np.argsort(keys, kind="stable")
            keys, tf = keys[order], tf[order]
        doc, term = keys >> 32, keys & 0xFFFFFFFF
        _, term, df = np.unique(term, return_inverse=True, return_counts=True)
        # A term of half of all documents tells nothing about any of them.
        idf = np.log((n - df + 0.5) / (df + 0.5))
        telling = idf[term] > 0
        doc, term, tf, df = doc[telling], term[telling], tf[telling], df * (idf > 0)
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[doc] / sizes.mean()))
        order = np.argsort(term, kind="stable")
        self.n, ends = n, np.cumsum(df)[:-1]
        self.posted, self.weight = np.split(doc[order], ends), np.split(weight[order], ends)
        self.terms, self.rows = term, np.searchsorted(doc, np.arange(n + 1))

    def scores(self, seed: int) -> np.ndarray:
        terms = self.terms[self.rows[seed] : self.rows[seed + 1]].tolist()
        if not terms:
            return np.zeros(self.n)
        return np.bincount(np.concatenate([self.posted[t] for t in terms]), np.concatenate([self.weight[t] for t in terms]), self.n)


def fill(sizes: list[int], index: Index, copies: np.ndarray, length: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, start, size); every piece is used up once.

    Pieces of equal texts have the same number in ``copies``. They share a
    sequence only where nothing else is left. So that it doesn't come to that, a
    text with nearly as many copies left as there are sequences to come goes first.
    """
    used, out, left = [0] * len(sizes), [], sum(sizes)
    free = np.ones(len(sizes), bool)
    _, copies, times = np.unique(copies, return_inverse=True, return_counts=True)
    repeated = times.max() > 1
    seed, waiting = None, iter(np.argsort(-np.array(sizes), kind="stable").tolist())
    while True:
        if seed is None:
            seed = next((k for k in waiting if free[k]), None)
            if seed is None:
                return out
        sequence, room, scores, one, seed = [], length, None, seed, None
        while True:
            times[copies[one]] -= free[one]
            free[one] = False
            size = min(room, sizes[one] - used[one])
            sequence.append((one, used[one], size))
            used[one] += size
            room -= size
            left -= size
            if not room:
                seed = one if used[one] < sizes[one] else None
                break
            if scores is None:
                scores = index.scores(one)
                scores[~free] = GONE
            if repeated:
                same = copies == copies[one]
                scores[same] = np.minimum(scores[same], LAST_CHOICE)
            scores[one] = GONE
            if repeated:
                most = int(times.argmax())
                if times[most] * length > URGENT * left:
                    urgent = (copies == most) & (scores >= 0)
                    if urgent.any():
                        one = int(urgent.argmax())
                        continue
            one = int(scores.argmax())
            if scores[one] == GONE:
                break
        if room:
            sequence = _powers_of_two(sequence, length - room)
            return [*out, *sequence]
        out.append(sequence)


def _powers_of_two(sequence: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    out, rest = [], list(reversed(sequence))
    for size in (1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1):
        part = []
        while size:
            one, start, held = rest.pop()
            if held > size:
                rest.append((one, start + size, held - size))
                held = size
            part.append((one, start, held))
            size -= held
        out.append(part)
    return out


def _packed(length: int):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("tokens", "ascending")])
        shard, tokens = table["shard"][0].as_py() << 32, table["tokens"].to_pylist()
        rows, number = [], 0
        for k, sums in enumerate(table["whole"].to_pylist()):
            for j, crc in enumerate(sums):
                rows.append((k, j * length, length, crc, number, 0))
                number += 1
        rest = [np.frombuffer(x, np.uint32) for x in table["rest"].to_pylist()]
        left = [k for k, ids in enumerate(rest) if len(ids)]
        terms, counts = table["terms"].to_pylist(), table["counts"].to_pylist()
        documents = [(rest[k], None) if terms[k] is None else (np.frombuffer(terms[k], np.uint32), np.frombuffer(counts[k], np.uint32)) for k in left]
        copies = table["copy"].to_numpy()[left]
        for sequence in fill([len(rest[k]) for k in left], Index(documents), copies, length) if left else []:
            offset = 0
            for one, start, size in sequence:
                k = left[one]
                rows.append((k, tokens[k] - len(rest[k]) + start, size, zlib.crc32(rest[k][start : start + size]), number, offset))
                offset += size
            number += 1
        made = np.array(rows, np.int64).reshape(-1, 6).T
        columns = {"doc_id": table["id"].take(pa.array(made[0])), "start": made[1], "length": made[2], "ids_crc32": made[3]}
        return pa.table(columns | {"doc_tokens": table["tokens"].take(pa.array(made[0])), "sequence_id": made[4] + shard, "offset": made[5]})

    return pack


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", shard_rows: int = ROWS_PER_SHARD) -> DataFrame:
    """Pack all of ``docs`` into sequences of ``length`` tokens, a power of two.

    ``tokenizer_dir`` holds the vocabulary (by default the folder in the
    environment variable TOKENIZER_DIR). Every document ends with the id 0; a
    null text counts as empty. Returns one row per piece of a document: doc_id,
    start (ids of the document before it), length, ids_crc32 (of its ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset. Related
    texts are looked for within shards of about ``shard_rows`` documents. Copies of
    a text are kept out of each other's sequences while a shard has other texts.
    """
    spark, tokenizer_dir = docs.sparkSession, tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as ranks, open(os.path.join(tokenizer_dir, VOCABULARY_FILE), "rb") as file:
        added = tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])
        vocabulary = spark.sparkContext.broadcast((ranks.read(), added))
    staging = Staging(spark, "packing")
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("copy"))
    pieces = named.mapInArrow(_tokenised(vocabulary, length), "id long, copy long, tokens long, whole array<long>, rest binary, terms binary, counts binary")
    pieces = staging.keep(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    shards = pieces.count() // shard_rows + 1
    groups = related_groups(pieces.select("row", F.coalesce("terms", "rest").alias("ids")), shard_rows, staging)
    # A text with very many copies is dealt to all shards, so that each has other texts beside it.
    common = pieces.groupBy("copy").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > shard_rows // MANY_COPIES).drop("n")
    spread = pieces.select("row", "copy").join(common, "copy", "left_semi").select("row", F.lit(True).alias("spread"))
    groups = groups.join(spread, "row", "left").select("row", F.when(F.col("spread"), F.xxhash64("row")).otherwise(F.col("group")).alias("group"))
    pieces = pieces.join(groups, "row").withColumn("shard", F.pmod(F.xxhash64("group"), F.lit(shards))).drop("row", "group")
    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return pieces.groupBy("shard").applyInArrow(_packed(length), kinds)
