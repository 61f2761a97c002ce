"""The manifest against a plain one that sorts all leaves."""

import random
import zlib
from hashlib import sha256

from adledger.llm.merkle import tamper_check

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, tree int, digest string"


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def digest(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return joined(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def grown(nodes):
    """The root over ``nodes``, and for each its siblings from its own level up."""
    beside = [[] for _ in nodes]
    at, level = list(range(len(nodes))), nodes
    while len(level) > 1:
        for k, i in enumerate(at):
            run = i // 16 * 16
            beside[k].append((level[run:i], level[i + 1 : run + 16]))
        at = [i // 16 for i in at]
        level = [joined(*level[k : k + 16]) for k in range(0, len(level), 16)]
    return level[0], beside


def plain(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, digest(*row), row))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    made = {s: (sorted(trees[s], key=lambda r: r[:3])) for s in names}
    grown_trees = {s: grown([leaf for *_, leaf, _ in made[s]]) for s in names}
    root, above = grown([grown_trees[s][0] for s in names])
    out = []
    for s, upper in zip(names, above):
        subroot, beside = grown_trees[s]
        for (_, _, leaf, row), path in zip(made[s], beside):
            path, folded = path + upper, leaf
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1]:
                lower = "".join(c.lower() if c.isascii() else c for c in row[1])
                folded = digest(row[0], lower, *row[2:])
            for left, right in path:
                folded = joined(*left, folded, *right)
            proof = joined(*[d for left, right in path for d in left + right])
            out.append((row[0], leaf, subroot, root, proof, folded, folded == root))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in tamper_check(docs).collect()]
    assert sorted(got, key=str) == sorted(plain(rows), key=str)


def test_manifest_equals_a_sorted_one(spark):
    draw = random.Random(3)
    ids = draw.sample(range(-400, 5000), 700) + [1 << 62, -(1 << 63), (1 << 63) - 1]
    rows = [(i, draw.choice([None, "", "Ab É" * 3, f"Text {i}", "low"]), draw.choice(["en", None]), draw.choice(["b", "b", "b", "a", "é", None]), i % 7) for i in ids]
    rows += [(5001, "alone", "en", "zz", None)]
    check(spark, rows)


def test_repeated_and_missing_ids(spark):
    rows = [(7, "A", "en", "s", 1)] * 20 + [(7, "B", "en", "s", 1), (7, None, None, "s", None), (8, "C", "en", "s", 1), (6, "D", "en", "s", 1)]
    rows += [(None, f"T{k}", None, None, None) for k in range(5)] + [(None, "T0", None, None, None), (None, "x", "en", "s", 1)]
    check(spark, rows)


def test_one_row_and_none(spark):
    check(spark, [(5, "Only", "en", None, 4)])
    assert tamper_check(spark.createDataFrame([], SCHEMA)).count() == 0
