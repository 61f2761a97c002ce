"""Source divergence against a plain version that goes through every term of every pair."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from adledger.llm import source_divergence
from adledger.llm.source_divergence import divergence

SCHEMA = "text string, lang string, source string, term string, rank int, p long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def plain(rows, least, top):
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = TERM.findall(lower(text or ""))
        langs[lang].add(source)
        counts[lang, source].update(found)
        docs[lang].update(set(found))
    out = []
    for lang, sources in langs.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= least)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(found):
            words = sum(found[t] for t in kept)
            return [1 + 10**9 * (found[t] + 2) // (words + 2 * len(kept)) for t in kept]

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        of = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(map(apart, of[s], of[o])), o.encode(), o) for o in sources if o != s]
            terms = [(-apart(p, q), t.encode(), t) for t, p, q in zip(kept, of[s], shares(whole)) if counts[lang, s][t] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, k + 1) for k, (value, _, item) in enumerate(items)]
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ab", "É", "x𝄞", "Zz", "naïve", "ß") for b in "abcdefghij"]
    rows = []
    for k in range(600):
        source = draw.choice(["a", "a", "a", "b", "ü", None, "", "c"])
        words = draw.choices(vocabulary, [1 + (i * (3 + len(source or "")) % 11) for i in range(60)], k=draw.randrange(0, 30))
        rows.append((draw.choice([" ", "-7 ", "\n"]).join(words), draw.choice(["en", "en", "de", None]), source))
    rows += [(None, "en", "empty"), ("", "none", "x"), ("1 2", "none", "y"), ("rare", "none", "y"), ("many " * 3000, "en", "a")]
    return rows + rows[:50]


@pytest.mark.parametrize("least, top", [(10, 10), (1, 3), (40, 100)])
def test_divergence_equals_plain_version(spark, rows, least, top):
    docs = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in divergence(docs, least, top).collect()]
    assert sorted(got) == sorted(plain(rows, least, top))
    assert len(got) == len(set(got))


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", 64)
    text = " ".join(f"{'ab' * (k % 9)}é" for k in range(400)) + " " + "z" * 500
    data = np.frombuffer(text.encode(), np.uint8)
    found = Counter()
    parts = list(source_divergence._parts(data, np.array([0, len(data)])))
    for part in parts:
        found.update(dict(zip(part["term"].to_pylist(), part["count"].to_pylist())))
    assert found == Counter(text.split()) and len(parts) > 10
