"""Secrets found through the index against a plain search of every text."""

import hashlib
import re

import pytest

from adledger.llm import secret_scan
from adledger.llm.secret_scan import BASE_RULES, RULES, Rule, secret_report, secret_spans, trigram_query

# Made-up texts; none of these credentials exists.
KEY = "AKIA" + "ABCD1234EFGH5678"
TEXTS = [
    None, "", "plain words on keys and passwords only", f"é𝄞 {KEY} x {KEY}z", "Password = 'abc.def/123' token=short api_key:\"0123456789\"",
    "token=token=abcdefgh; token: token: abcdefghij", "PASSWD=1 secret  =   zzzzzzzz secretsecret=yyyyyyyyy", "toKen=abcdefghi ſecret=abcdefghi",
    "0" * 31 + " " + "0f" * 40 + "G" + "ab" * 16, "a" * 100_000 + KEY + " token=" + "q" * 5000, "-----BEGIN RSA PRIVATE KEY-----\nx\n-----BEGIN PRIVATE KEY-----",
    "see https://me:hunter22@host/ and http://a:b@c", "ghp_" + "a1" * 18 + " xoxb-1", "apikey=\n12345678 apikey= 12345678", "api_key" * 3000 + "=12345678", "token=aaaaaaaaa " * 400,
]


def plain(text, rules=RULES):
    spans = []
    for rank, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                spans.append((m.start(), rank, m.end()))
    return sorted(spans)


def named(spans):
    return ",".join(f"{RULES[rank].kind}:{start}:{end}" for start, rank, end in spans)


@pytest.fixture(scope="module")
def rows():
    ids = [*range(len(TEXTS) - 3), 0, None, None]
    return [(i, text, "a", "b", 1) for i, text in zip(ids, TEXTS)] * 2


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, part string, spans string, rule_0 int").repartition(3)


def test_report_equals_plain_search(docs, rows):
    want = []
    for i, text, *_ in rows:
        spans = plain(text)
        base = [s for s in spans if s[1] < len(BASE_RULES)]
        counts = [sum(rank == k for _, rank, _ in base) for k in range(len(BASE_RULES))]
        want.append((i, *counts, hashlib.sha256(named(base).encode()).hexdigest(), named(spans)))
    got = [tuple(r) for r in secret_report(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert secret_report(docs.limit(0)).count() == 0


def test_one_rule_with_and_without_trigrams(docs, rows):
    for rule in (Rule("word", r"secre(t|cy)+"), Rule("any", r"[xyz]{2}"), Rule("either", r"abc|z")):
        got = sorted(([tuple(s) for s in r.spans] for r in secret_spans(docs, (rule,)).collect()))
        assert got == sorted(plain(text, (rule,)) for _, text, *_ in rows)


def test_trigram_queries():
    assert trigram_query("abcd|xyz") == [{"abc", "bcd"}, {"xyz"}]
    assert trigram_query("ab?cde") == [{"abc", "bcd", "cde"}, {"acd", "cde"}]
    assert trigram_query("ABC[0-9]+x") == [{"abc"}]
    assert trigram_query("abc|d") == trigram_query("a.b.c") == trigram_query("[0-9a-f]{32,}") == []
    assert trigram_query("(abc)+d") == [{"abc"}] and trigram_query("abc(def)*") == [{"abc"}]


def test_texts_without_the_trigrams_are_not_candidates(docs):
    query = {0: trigram_query(BASE_RULES[1].pattern)}
    found = secret_scan.candidates(docs.where("doc_id in (1, 3, 9)"), query, 21, "doc_id", "text")
    places = found.selectExpr("sum(bitmap_count(rule_0)) as n").first().n
    assert places == 2
