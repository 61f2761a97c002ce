"""Secrets in texts, found through an inverted index of trigrams.

Each rule's regex tells which trigrams a matching text must hold: an OR over its
alternatives, each an AND of trigrams. Postings are bitmaps of document places,
so a rule's candidates are ANDs and ORs of bitmaps, and only these texts are
searched for it. A rule without such trigrams searches every text. The index
holds the trigrams that some rule asks for, in lower case.

A place is a hash of the document's id. Documents that share one (repeated ids,
null ids, chance) are candidates together, which costs time but changes no result.
All places take 128 MB at most; where far more than a billion documents are
scanned at once, most of them become candidates.
"""

from __future__ import annotations

import re._parser as regex_parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Patterns keep to what Java and Python read alike.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("service_token", r"(?:ghp_|gho_|ghs_|github_pat_|glpat-|xoxb-|xoxp-)[A-Za-z0-9_-]{16,}"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{4,256}@"),
)

GAP = "\0"  # stands for any text, also for none
MOST_ALTERNATIVES = 64
PART_BITS = 15  # bits of a place within one stored bitmap
LEAST_BITS, MOST_BITS = 21, 30
SPAN = "struct<start int, rank int, end int>"


def alternatives(parsed) -> set[str]:
    """Texts of which a match holds one, with gaps where anything may stand."""
    found = {""}
    for op, value in parsed:
        name, part = str(op), {GAP}
        if name == "LITERAL" and value < 128:
            part = {chr(value).lower()}
        elif name == "SUBPATTERN":
            part = alternatives(value[-1])
        elif name == "BRANCH":
            part = set().union(*map(alternatives, value[1]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, body = value
            inner = alternatives(body)
            if least:
                part = inner if least == most == 1 else {text + GAP for text in inner}
            elif most == 1 and inner != {GAP}:
                part = {"", *inner}
        elif name.startswith(("AT", "ASSERT")):
            part = {""} if name == "AT" else {GAP}
        if len(found) * len(part) > MOST_ALTERNATIVES:
            part = {GAP}
        found = {head + tail for head in found for tail in part}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The trigrams of each alternative; a text that matches holds all those of one.

    Empty when some alternative has none, so that nothing can be ruled out.
    """
    clauses = set()
    for text in alternatives(regex_parser.parse(pattern)):
        runs = text.split(GAP)
        clauses.add(frozenset(run[k : k + 3] for run in runs for k in range(len(run) - 2)))
    if frozenset() in clauses:
        return []
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def _place(id_col: str, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - bits)


def postings(docs: DataFrame, trigrams: list[str], bits: int, id_col: str, text_col: str) -> DataFrame:
    """The index: for each trigram and part, a bitmap of the places whose text holds it."""
    text = F.lower(F.col(text_col))
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(k)) for k, t in enumerate(trigrams)]))
    rows = docs.select(_place(id_col, bits).alias("place"), F.explode(held).alias("trigram"))
    inside = F.col("place").bitwiseAND(F.lit((1 << PART_BITS) - 1))
    rows = rows.select("trigram", F.shiftright("place", PART_BITS).alias("part"), inside.alias("bit"))
    # Dealt out first, so that no task makes a bitmap for each of its few documents.
    return rows.repartition("trigram", "part").groupBy("trigram", "part").agg(F.bitmap_construct_agg("bit").alias("places"))


def candidates(docs: DataFrame, queries: dict[int, list[frozenset[str]]], bits: int, id_col: str, text_col: str) -> DataFrame:
    """For each part, the bitmaps of the places that each rule (by its number) must search."""
    trigrams = sorted(set().union(*(clause for query in queries.values() for clause in query)))
    number = {t: k for k, t in enumerate(trigrams)}
    clauses = [(rule, clause) for rule, query in queries.items() for clause in query]
    wanted = [(rule, k, len(clause), number[t]) for k, (rule, clause) in enumerate(clauses) for t in clause]
    wanted = F.broadcast(docs.sparkSession.createDataFrame(wanted, "rule int, clause int, size int, trigram int"))
    found = postings(docs, trigrams, bits, id_col, text_col).join(wanted, "trigram")
    every = found.groupBy("part", "rule", "clause", "size").agg(F.count("places").alias("n"), F.bitmap_and_agg("places").alias("places"))
    any_clause = every.where("n = size").groupBy("part", "rule").agg(F.bitmap_or_agg("places").alias("places"))
    of_rule = [F.max(F.when(F.col("rule") == rule, F.col("places"))).alias(f"rule_{rule}") for rule in queries]
    return any_clause.groupBy("part").agg(*of_rule)


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches, in code points: what lies between matches gives their places."""
    pattern = F.lit(rule.pattern)
    taken = lambda group: F.regexp_extract_all(text, pattern, F.lit(group))
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    sizes = F.zip_with(taken(0), taken(rule.group), lambda m, g: F.struct(F.char_length(m).alias("whole"), F.char_length(g).alias("secret")))
    steps = F.zip_with(between, sizes, lambda gap, m: F.struct(gap.alias("gap"), m.alias("match")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["match"]["whole"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        spans = F.when(x["match"]["secret"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    found = F.aggregate(steps, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _joined(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, an array of (start, rank, end).

    Rank is the rule's place in ``rules``; spans are ordered by start, then rank,
    and count code points. Each rule finds what its regex finds from left to right
    without overlap. Null and empty texts have no spans; each repeated row, and
    each row with a null id, has a row of its own. Other columns are not read.
    """
    queries = {k: query for k, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if queries:
        bits = min(MOST_BITS - len(queries).bit_length(), max(LEAST_BITS, (8 * docs.count()).bit_length()))
        places = F.broadcast(candidates(docs, queries, bits, "id", "text"))
        place = _place("id", bits)
        docs = docs.withColumn("part", F.shiftright(place, PART_BITS)).join(places, "part", "left")
        inside = place.bitwiseAND(F.lit((1 << PART_BITS) - 1)).cast("int")

    def hit(rule: int) -> Column:
        byte = F.substring(F.col(f"rule_{rule}"), F.shiftright(inside, 3) + 1, F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        return F.coalesce(F.getbit(value, inside.bitwiseAND(F.lit(7))) == 1, F.lit(False))

    none = F.array().cast(f"array<{SPAN}>")
    text = F.col("text")
    found = [F.when(hit(k), _spans(text, rule, k)).otherwise(none) if k in queries else _spans(text, rule, k) for k, rule in enumerate(rules)]
    return docs.select(F.col("id").alias(id_col), F.array_sort(F.concat(*found)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of secrets of each basic kind, a digest of their spans, and all spans."""
    base = len(BASE_RULES)
    found = secret_spans(docs)
    of = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id",
        *[of(k).alias(f"n_{rule.kind}") for k, rule in enumerate(BASE_RULES)],
        F.sha2(_joined(F.filter("spans", lambda s: s["rank"] < base), RULES).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("spans"), RULES).alias("spans"),
    )
