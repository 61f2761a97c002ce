"""Each operator on texts against a plain version of its rule, over small odd tables."""

import hashlib
import math
import os
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adledger.llm import exact_dedup, jaccard_join, kneser_ney, mixing, packing, quality, sharding, toxicity

# Made-up texts: nulls, blanks, copies in other case, near copies, a long text and one without spaces.
LONG = " ".join(f"w{k % 700}" for k in range(9000))
BASE = [f"b{k}" for k in range(60)]
TEXTS = [None, "", " \n\t ", "one", "ONE", "one two", "One Two three", "é É x", "É é x", LONG, LONG + " end", LONG.upper(), "z" * 5000, "'s  it's\n\n ok \x0b y"]
TEXTS += ["<|endoftext|>", "a  <|endoftext|>  b <|endoftext|>\n<b <|end"]
TEXTS += [" ".join(BASE[:k] + ["new"] + BASE[k:]) for k in range(0, 60, 4)] + [" ".join(BASE)] * 3


@pytest.fixture(scope="module")
def rows():
    return [(k * 7 % 101, t, ("b", None, "a", "c")[k % 4], "extra") for k, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string").repartition(3)


def words(text):
    return (text or "").encode().lower().split()


def linked(texts, width, percent):
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width, percent, region", [(3, 90, 1 << 21), (5, 80, 1 << 21), (3, 90, 150)])
def test_jaccard_components_equal_all_pairs(docs, rows, width, percent, region):
    found = jaccard_join.jaccard_components(docs, width=width, percent=percent, region_shingles=region).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked({r[0]: r[1] for r in rows}, width, percent)


def test_regions_split_by_pivots_lose_no_connection():
    rng, sets = np.random.default_rng(0), []
    for center in range(12):
        base = rng.choice(10_000, 80, replace=False)
        sets += [np.unique(np.where(rng.random(80) < 0.04, rng.integers(0, 10_000, 80), base)) for _ in range(25)]
    offsets = np.cumsum([0, *map(len, sets)])
    got = jaccard_join.Region(np.concatenate(sets).astype(np.uint64), offsets, 90).join()
    want = linked({k: " ".join(map(str, s)) for k, s in enumerate(sets)}, 1, 90)
    assert len(set(zip(got, (want[k][1] for k in range(len(sets)))))) == len(set(got)) == len({g for _, g in want.values()})


def test_exact_duplicates_equal_grouping_by_text(docs, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[(t or "").encode().lower()].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs).collect()} == want
    twice = exact_dedup.without_duplicates(docs.union(docs))
    assert twice.columns == docs.columns and sorted(r.doc_id for r in twice.collect()) == sorted(i for i in want if want[i][2])


def test_common_chunks_are_compared_in_parts(docs):
    many = docs.selectExpr("explode(sequence(0, 5)) as k", "doc_id", "text").selectExpr("doc_id + 1000 * k as doc_id", "text").repartition(12)
    plain = {tuple(r) for r in exact_dedup.exact_duplicates(many).collect()}
    parted = {tuple(r) for r in exact_dedup.equal_texts(many, most_common=5, part_copies=2).drop("row").collect()}
    assert parted == plain and len(plain) == 6 * len(TEXTS)


def test_columns_of_any_name_pass_through(docs):
    own = ["_id", "_key", "row", "key", "kept_id", "turn_id", "first_id", "size", "taken"]
    wide = docs.drop("id").selectExpr("*", *(f"concat('{c}', doc_id) as `{c}`" for c in own))
    for stage in (exact_dedup.without_duplicates, jaccard_join.one_of_each_group, mixing.mixed):
        out = stage(wide)
        found = out.collect()
        assert out.columns == wide.columns and found
        assert all(r[c] == f"{c}{r.doc_id}" for r in found for c in own)


def test_chunks_follow_content_and_join_to_the_text():
    data = np.random.default_rng(1).integers(97, 123, 60_000).astype(np.uint8)
    shifted = np.concatenate([data[:10], data])
    ends = [exact_dedup.chunk_ends(d, np.array([0, len(d)]))[0] for d in (data, shifted)]
    assert ends[0][-1] == len(data) and max(np.diff([0, *ends[0]])) <= exact_dedup.MOST
    assert len({e + 10 for e in ends[0]} & set(ends[1])) > len(ends[0]) / 2


def test_mix_reaches_targets(docs, rows):
    plan = {r.doc_id: r for r in mixing.mixing_plan(docs).collect()}
    size, taken, source = Counter(), Counter(), {i: s for i, _, s, _ in rows}
    for i, text, *_ in rows:
        assert plan[i].size == len(words(text)) and 0 <= plan[i].taken <= 2 * plan[i].size
        size[source[i]] += plan[i].size
        taken[source[i]] += plan[i].taken
    targets = {source[i]: r.target for i, r in plan.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size.values()))
    weights = dict(zip(["a", "b", "c", None], (3, 1, 2, 3)))
    levels = {targets[s] / weights[s] for s in targets if targets[s] < 2 * size[s] - 1e-6}
    assert max(levels) == pytest.approx(min(levels))
    assert all(abs(taken[s] - targets[s]) <= 1 and targets[s] <= 2 * size[s] for s in targets)
    text = mixing.mixed(docs).collect()
    assert sum(len(words(r.text)) for r in text) == sum(taken.values())


def test_mix_tells_rows_of_equal_or_missing_ids_apart(spark):
    # Made-up rows: one id with two texts, one row twice, and two rows without an id.
    rows = [(1, "a b c", "s"), (1, "d e", "s"), (2, "f g h i", "t"), (2, "f g h i", "t"), (None, "j k", "s"), (None, "l m n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = Counter(w for r in mixing.mixed(docs, budget=2.0).collect() for w in r.text.split())
    assert found == Counter({w: 2 for w in "abcdejklmn"}) + Counter({w: 4 for w in "fghi"})
    plan = [(r.doc_id, r.size, r.taken) for r in mixing.mixing_plan(docs, budget=2.0).collect()]
    assert Counter(plan) == Counter((i, len(t.split()), 2 * len(t.split())) for i, t, _ in rows)


def test_shards_balance_and_keep_equal_texts_together(docs, rows):
    found = {r.doc_id: r for r in sharding.balanced_shards(docs, shards=3).collect()}
    slots, together = defaultdict(list), defaultdict(set)
    for i, text, *_ in rows:
        raw = (text or "").encode()
        assert (found[i].size, found[i].text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        slots[found[i].shard].append(found[i].slot)
        together[text].add(found[i].shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in together.values())


def test_differencing_balances_and_reports_places():
    weights = np.random.default_rng(0).integers(1, 1000, 500).tolist()
    sums, went = sharding.difference([[w, 0, 0, 0] for w in weights])
    real = [sum(w for w, g in zip(weights, went) if g[0] == k) for k in range(4)]
    assert real == sums and max(sums) - min(sums) <= 2


def test_packed_pieces_rebuild_all_tokens(docs, rows):
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_sequences(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text, *_ in rows:
        ids, at = np.array(tokens.encode(text or "", add_special_tokens=False).ids + [0], np.uint32), 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for held in sequences.values():
        total = sum(p.length for p in held)
        assert sorted(p.offset for p in held)[0] == 0 and total <= 1024 and total & (total - 1) == 0


def test_related_texts_share_a_sequence_among_many_shards(spark):
    # Made-up texts: groups of six with half of their words in common, among words that all texts use.
    rng = np.random.default_rng(0)
    name = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6))
    texts = []
    for _ in range(200):
        both = [name() for _ in range(20)]
        texts += [" ".join(rng.permutation(both + [name() for _ in range(10)] + [f"w{k}" for k in rng.integers(0, 50, 10)])) for _ in range(6)]
    held = defaultdict(set)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.packed_sequences(df, shard_rows=30).collect():
        held[r.doc_id].add(r.sequence_id)
    assert len({s >> 32 for found in held.values() for s in found}) > 30
    met = [any(held[k] & held[j] for j in range(k - k % 6, k - k % 6 + 6) if j != k) for k in range(len(texts))]
    assert np.mean(met) > 0.8


def test_copies_stay_out_of_each_others_sequences(spark):
    # Made-up texts: a mix that repeats most documents, and one text that makes up a third of all rows.
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 3000, rng.integers(20, 700))) for _ in range(300)]
    hot = " ".join(f"h{k}" for k in range(150))
    rows = [(k, t) for k, t in enumerate(texts)] * 2 + [(1000 + k, hot) for k in range(300)]
    held = defaultdict(list)
    found = packing.packed_sequences(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), shard_rows=200).collect()
    for r in found:
        held[r.sequence_id].append(min(r.doc_id, 1000))
    assert len({s >> 32 for s in held}) > 2
    twice = sum(len(ids) != len(set(ids)) for ids in held.values())
    assert twice <= len({s >> 32 for s in held})


def test_blocks_of_text_take_little_memory():
    # Made-up texts of 3 MB in one batch.
    numbers, ids = np.random.default_rng(0).integers(0, 5_000, (2_000, 300)), pa.array(range(2_000))
    batch = pa.RecordBatch.from_arrays([ids, pa.array([" ".join(f"w{k}" for k in row) for row in numbers]), ids], ["id", "text", "copy"])
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE), "rb") as ranks:
        vocabulary = SimpleNamespace(value=(ranks.read(), ()))
    model = SimpleNamespace(value=(np.zeros(quality.BUCKETS + 1, np.float32), 1.0, 0.0))
    for made in (quality._good(model, "text", 0.0), exact_dedup._recipes, jaccard_join._profiles(5, 80), packing._tokenised(vocabulary, 1024)):
        for _ in made([batch]):
            pass
        tracemalloc.start()
        try:
            assert sum(part.num_rows for part in made([batch])) == 2_000
            assert tracemalloc.get_traced_memory()[1] < 20e6
        finally:
            tracemalloc.stop()


def test_encoder_starts_anew_when_full(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE), "rb") as file:
        tokens = packing.Encoder(file.read())
    monkeypatch.setattr(packing, "REMEMBERED", 10)
    for text in ("a b a b", "longer words than before, and more of them", "", "a b", "b c"):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, bounds = packing.encode(data, np.array([0, len(data)]), tokens)
        assert ids.tolist() == [*tokens.tokens.encode_ordinary(text), 0] and bounds.tolist() == [0, len(ids)]


@pytest.mark.parametrize("shard_rows", [10_000, 2])
def test_kneser_ney_equals_plain_counts_and_sums_to_one(spark, docs, rows, shard_rows, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SHARD_ROWS", shard_rows)
    learned = {r.doc_id for r in docs.where("doc_id % 3 != 0").collect()}
    single, pairs = Counter(), Counter()
    for i, text, *_ in rows:
        if i in learned:
            w = [*words(text), "end"]
            single.update(w)
            pairs.update(zip(["start", *w], w))
    before, kinds = Counter(w for _, w in pairs), Counter(pairs.values())
    off = kneser_ney.discounts(*(kinds[k] for k in (1, 2, 3, 4)))
    spread = Counter(before.values())
    less = kneser_ney.discounts(*(spread[k] for k in (1, 2, 3, 4)))
    spare = sum(less[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(a, w):
        share = (before[w] - less[min(before[w], 3)]) / len(pairs) + spare / (len(single) + 1)
        after = [n for (x, _), n in pairs.items() if x == a]
        n = pairs[a, w]
        return (n - off[min(n, 3)] + sum(off[min(m, 3)] for m in after) * share) / sum(after) if after else share

    assert sum(chance("start", w) for w in [*single, "unseen"]) == pytest.approx(1)
    found = {r.doc_id: r for r in kneser_ney.text_scores(docs, docs["doc_id"] % 3 != 0).collect()}
    for i, text, *_ in rows[:9]:
        w = [*words(text), "end"]
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(w), sum(x in single for x in w), single.total())
        assert found[i].score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["start", *w], w)))


def test_classifiers_tell_held_out_texts_apart(spark):
    rng = np.random.default_rng(3)
    plain = [" ".join(rng.choice(BASE, 40)) for _ in range(400)]
    # Made-up words stand for toxic and for poor text.
    marked = [t if k % 4 else t.replace(" ", f" grol{k % 7} ", 1) + f" grol{k % 11} grolx" for k, t in enumerate(plain)]
    docs = spark.createDataFrame([*enumerate(marked), (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0), int(k % 4 == 0)) for k in range(400)], "doc_id long, quality int, toxic int")
    for judged, right in ((quality.judged_quality, lambda k: k % 4 > 0), (toxicity.judged_toxicity, lambda k: k % 4 == 0)):
        found = judged(docs, labels).collect()
        assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
        apart = [r for r in found if r.held_out and r.doc_id < 400]
        assert np.mean([r.predicted == right(r.doc_id) for r in apart]) > 0.9
        assert len({r.score for r in judged(docs, labels.limit(0)).collect()}) == 1


def test_empty_tables(docs):
    none = docs.limit(0)
    for run in (jaccard_join.jaccard_components, exact_dedup.exact_duplicates, mixing.mixing_plan, mixing.mixed, sharding.byte_sharding, packing.packed_sequences, kneser_ney.held_out_scores):
        assert run(none).count() == 0
