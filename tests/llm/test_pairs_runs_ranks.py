"""Shingle duplicates, periodic runs and ranked search against brute force on small made-up texts,
odd rows included."""

import math
import random
import re
from collections import Counter

import pytest

from skytrace.llm import minhash, periodic, ranking

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, component_id string, rank string, runs string"  # the last three names clash with results
ODD = [None, "", " \n", "one", "One", "one two", "\x1c\x85", "İstanbul ǅ", "a" * 30_000]


def frame(spark, texts):
    return spark.createDataFrame([(i, x, "c", "r", "s") for i, x in enumerate(texts)], SCHEMA).repartition(3)


# ---------------------------------------------------------------- shingle duplicates


def edited(rng, words, share):
    return " ".join(rng.choice("abcdefgh") * 3 if rng.random() < share else w for w in words)


def components(texts, percent=80):
    sets = []
    for x in texts:
        words = WORD.findall((x or "").translate(LOWER))
        sets.append({*zip(words, words[1:])} if len(words) > 1 else {*words})
    low = [*range(len(texts))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(low[i], low[j]), min(low[i], low[j])
                low = [new if x == old else x for x in low]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, low, strict=True))}


@pytest.mark.parametrize("tile", [minhash.TILE, 8])
def test_groups_of_similar_sets(spark, monkeypatch, tile):
    monkeypatch.setattr(minhash, "TILE", tile)
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(4):  # families whose members are partly over and partly under the limit
        words = rng.choices(vocabulary, k=120)
        texts += [edited(rng, words, rng.choice([0.0, 0.02, 0.05, 0.08, 0.15])) for _ in range(25)]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(40)] + ODD + [texts[0], texts[7]]
    rng.shuffle(texts)
    want = components(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicate_sets(frame(spark, texts)).collect()}
    assert got == want
    assert 10 < sum(c != i for i, (_, c) in want.items()) < 110


def test_likely_links_of_a_large_group_are_few(spark, monkeypatch):
    made, compare = [], minhash.cut_lineage

    def noted(spark, df, purpose):
        out = compare(spark, df, purpose)
        made.append((purpose, out.count()))
        return out

    monkeypatch.setattr(minhash, "cut_lineage", noted)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(150)]
    texts = [edited(rng, words, 0.05) for _ in range(150)]  # many pairs of which are just under the limit
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicate_sets(frame(spark, texts)).collect()}
    assert got == components(texts)
    assert sum(n for purpose, n in made if purpose == "links") < (minhash.FIRST_BANDS + 3) * len(texts)


def test_shingle_sets_of_no_documents_and_of_null_keys(spark):
    assert minhash.near_duplicate_sets(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, None)], "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id) for r in minhash.near_duplicate_sets(rows).collect())
    assert got == {(None, 5): 1, (5, 5): 2, (None, None): 1}


def test_signatures_agree_as_often_as_sets_do():
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[500:2500])
    x, y = minhash.signatures([minhash.shingle_set(a), minhash.shingle_set(b)])
    assert abs((x == y).mean() - 0.6) < 0.12


# ---------------------------------------------------------------- periodic runs


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if j > i and length >= max(24, 3 * period):
                found.setdefault((i, length), period)
            i = max(j, i + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def looping_texts(rng, n):
    out = []
    for _ in range(n):
        words: list[str] = []
        while len(words) < rng.choice([5, 40, 150, 500]):
            if rng.random() < 0.5:
                unit = rng.choices("abcdefghijklmnop"[: rng.choice([1, 2, 16])], k=rng.randint(1, rng.choice([2, 9, 20, 70])))
                words += (unit * 60)[: rng.randint(1, 7 * len(unit))]
            else:
                words += rng.choices("abcdefghi", k=rng.randint(1, 30))
        out.append(rng.choice([" ", "\n", " \t "]).join(words))
    return out


def test_runs_and_what_is_left_without_them(spark):
    texts = looping_texts(random.Random(6), 250) + ODD + ["x " * 5000, "a b c d e f g h " * 3, "a b c d e f g h " * 2 + "a b c d e f g"]
    docs = periodic.with_runs(frame(spark, texts).drop("runs"))
    found = 0
    for r in docs.select("doc_id", "runs", periodic.collapsed("text", "runs").alias("left")).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        want = runs_of(words)
        assert [tuple(x) for x in r.runs or []] == want
        gone = {i for start, period, length in want for i in range(start + period, start + length)}
        assert r.left == " ".join(w for i, w in enumerate(words) if i not in gone)
        found += len(want)
    assert found > 100
    assert periodic.with_runs(spark.createDataFrame([], SCHEMA).drop("runs")).count() == 0


# ---------------------------------------------------------------- ranked search


def ranking_of(texts, query, top):
    counts = [Counter(TERM.findall((x or "").translate(LOWER))) for x in texts]
    n, length = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in counts) + 1))) for t in {*TERM.findall((query or "").translate(LOWER))}}
    scores = []
    for i, c in enumerate(counts):
        m = 50 + (50 * sum(c.values()) * n) // max(length, 1)
        score = sum(w * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in weight.items())
        if score > 0:
            scores.append((-score, i))
    return [(rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top])]


@pytest.mark.parametrize("bucket, block", [(ranking.BUCKET, ranking.BLOCK), (600, 200)])
def test_best_documents_of_each_query(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(ranking, "BUCKET", bucket)
    monkeypatch.setattr(ranking, "BLOCK", block)
    rng = random.Random(3)
    words = [f"t{i}" for i in range(60)] + ["Über", "naïve", "x1"]
    mixed = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    texts = [mixed(rng.choice([1, 5, 30, 200])) for _ in range(150)] + ODD + ["t1 t2"] * 30
    queries = [mixed(rng.randint(1, 12)) for _ in range(12)] + [None, "", "- -", "unknown", "one ONE"]
    items = spark.createDataFrame([(100 + i, q, "r") for i, q in enumerate(queries)], "item_id int, text string, rank string")
    got = sorted((r.item_id, r.rank, r.doc_id, r.score) for r in ranking.best_documents(frame(spark, texts), items, top=20).collect())
    assert got == [(100 + i, *row) for i, q in enumerate(queries) for row in ranking_of(texts, q, 20)]
    assert len(got) > 150


def test_ranking_of_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    docs = spark.createDataFrame([], SCHEMA)
    assert ranking.best_documents(docs, items).count() == 0
    found = ranking.best_documents(frame(spark, ["a"]), items.limit(0))
    assert found.count() == 0 and found.columns == ["item_id", "rank", "doc_id", "score"]
