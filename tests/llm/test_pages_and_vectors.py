"""Web archives as an exact round trip, and embeddings against all pairs."""

import base64
import hashlib

import numpy as np
import pytest

from adledger.llm import embedding_dedup, warc

# Made-up pages: nulls, copies, one with a record's own delimiters in it, one of many segments.
PAGES = [(1, "http://a", None), (2, None, ""), (3, "http://b c", "é\r\n\r\nWARC/1.1\r\n"), (4, "u", "x" * 200_000), (5, "u", "x" * 200_000), (9, "u", "ok")]


def test_archives_give_pages_back(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in warc.archive_round_trip(pages).collect()}
    first = {}
    for i, _, html in PAGES:
        raw = (html or "").encode()
        old = first.setdefault(raw, i)
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert found[i] == (len(raw), digest, "response" if old == i else "revisit", None if old == i else old)
    assert len(found) == len(PAGES) and warc.archive_round_trip(pages.limit(0)).count() == 0


def test_every_row_has_a_record_whatever_its_id(spark):
    # Made-up pages: a page seen twice with other text, repeated rows, and rows without an id.
    rows = [(1, "u", "old"), (1, "u", "new"), (2, "u", "same"), (2, "u", "same"), (2, "u", "same"), (None, "u", "same"), (None, "u", "x"), (None, "u", "x")]
    found = warc.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    made = sorted((str(r.page_id), r.payload_bytes, r.record_type, str(r.refers_to)) for r in found)
    same = [("2", 4, "response", "None"), ("2", 4, "revisit", "2"), ("2", 4, "revisit", "2"), ("None", 4, "revisit", "2")]
    assert made == sorted([("1", 3, "response", "None")] * 2 + same + [("None", 1, "response", "None"), ("None", 1, "revisit", "None")])


def test_chunked_framing_round_trip():
    for payload in (b"", b"a", b"0\r\n\r\n" * 50):
        assert warc.unframed(warc.framed(payload, 7)) == payload
    with pytest.raises(ValueError):
        warc.unframed(b"5\r\nabc")


@pytest.mark.parametrize("bucket", [4096, 7])
def test_near_duplicates_equal_all_pairs(spark, bucket):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(40, 24))
    vectors = (centers[rng.integers(0, 40, 300)] + 0.12 * rng.normal(size=(300, 24))).tolist()
    vectors[5], vectors[6], vectors[7], vectors[8], vectors[9] = None, [0.0] * 24, [float("nan")] * 24, [None] * 24, vectors[10]
    sound = np.array([v is not None and k not in (6, 7, 8) for k, v in enumerate(vectors)])
    x = np.array([v if s else [1.0] * 24 for v, s in zip(vectors, sound)])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.9) & sound & sound[:, None] & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    for _ in range(50):
        group = np.minimum(group, np.where(near, group, 300).min(1))
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = sorted(embedding_dedup.near_duplicates(df, bucket=bucket).collect())
    links = np.array([r.n_links for r in found])
    assert len(found) == 300 and (links <= near.sum(1)).all() and links.sum() >= 0.9 * near.sum()
    assert np.mean([r.component_id == g for r, g in zip(found, group)]) > 0.95
    assert all(r.kept == (r.component_id == r.vec_id) for r in found)
    assert embedding_dedup.near_duplicates(df.limit(0)).count() == 0


def test_recall_holds_for_vectors_that_lean_one_way(spark):
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    one = unit(0.7 * unit(rng.normal(size=48)) + 0.714 * unit(rng.normal(size=(2000, 48))))
    way = rng.normal(size=one.shape)
    other = 0.901 * one + (1 - 0.901**2) ** 0.5 * unit(way - (way * one).sum(1, keepdims=True) * one)
    both = np.concatenate([one, other])
    true = (both @ both.T >= 0.9).sum() - len(both)
    df = spark.createDataFrame(list(enumerate(both.tolist())), "vec_id long, embedding array<double>")
    assert true >= 4000 and sum(r.n_links for r in embedding_dedup.near_duplicates(df).collect()) >= 0.93 * true


def test_vectors_link_within_each_length(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [1.0, 0.1]), (6, [1.0, 0.0]), (7, [2.0])]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.9999).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 2, 4), (5, 2, 4), (6, 2, 4), (7, 0, 7)]
