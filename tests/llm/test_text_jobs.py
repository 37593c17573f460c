"""Text operators against brute force on small made-up texts, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.accumulators import AccumulatorParam
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from skytrace.llm import fingerprints, line_dedup, packing, pieces, quality, simhash, suffix_dedup, token_counts, toxicity, url_filter
from skytrace.llm.neighbours import with_next_text
from skytrace.llm.suffixes import suffix_array
from skytrace.llm.tokens import tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score double, sequence_id string, rank string"  # the last three names clash with results


class Largest(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, a, b):
        return max(a, b)


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in ("to", "ré", "mi") for b in ("la", "ße", "no") for c in ("n", "ts", "")]

    def line(n):
        return " ".join(rng.choices(words, k=n)) + "."

    texts = ["\n".join(line(rng.randint(3, 30)) for _ in range(rng.randint(1, 6))) for _ in range(25)]
    shared = line(40)
    texts += [texts[0], texts[0].replace("n", "m", 1), texts[3], f"{line(12)}\n{shared}", f"{shared}\n{line(9)}", f"x {shared} y"]
    texts += [None, "", " ", "For " * 300, "a\x1cb\x85c <|endoftext|> İstanbul's", "日本語 😀 ﬁ", "word", "\n\n", "one two", "x" * 450]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, x, 0.5, "s", "r") for i, x in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for _ in range(2000):
        s = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(16))]
        assert suffix_array(np.array(s, np.int64)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def without_repeats(texts):
    """Bytes, removed bytes and runs, and hash of what is left of each text, window by window."""
    seen, want = set(), {}
    for i, x in enumerate(texts):
        data = (x or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            gone[p : p + 100] |= data[p : p + 100] in seen
            seen.add(data[p : p + 100])
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want[i] = (len(data), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), hashlib.sha256(left).hexdigest())
    return want


def test_repeated_windows_go(docs, none, texts):
    want = without_repeats(texts)
    got = {r.doc_id: tuple(r.cut)[:4] for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == want
    assert sum(w[1] for w in want.values()) > 500
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_a_frequent_phrase_is_not_compared_in_one_group(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MANY", 10)
    most, compare = spark.sparkContext.accumulator(0, Largest()), suffix_dedup._compare

    def watched(batches):
        for rows in batches:
            most.add(int(rows.groupby("core").size().max()) if len(rows) else 0)
            yield from compare(iter([rows]))

    monkeypatch.setattr(suffix_dedup, "_compare", watched)
    rng = random.Random(8)
    footer = "This page may be copied as long as its source is named and nothing is changed in it; ask us."
    texts = []
    for i in range(120):
        before, after = ("".join(rng.choices("abcdefgh ", k=150)) for _ in range(2))
        texts.append(f"{before}{'Note: ' * (i % 3 == 0)}{footer}{' Thanks!' * (i % 4 == 0)}{after}")
    want = without_repeats(texts)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: tuple(r.cut)[:4] for r in suffix_dedup.remove_repeats(docs).collect()} == want
    assert 20 < sum(w[1] > 0 for w in want.values()) < 110
    assert most.value <= 10


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
def test_repeated_anchors_are_found_across_batches(size):
    rng = random.Random(size)
    rows = pd.DataFrame(sorted((rng.randrange(60), rng.randrange(3), rng.randrange(4), rng.randrange(2)) for _ in range(150)), columns=["core", "around", "doc_id", "at"]).assign(again=False)
    kinds = rows.groupby("core")["around"].nunique()
    want, seen = set(), set()
    for core, around, doc, at in dict.fromkeys(rows[["core", "around", "doc_id", "at"]].itertuples(index=False, name=None)):
        again = (core, around) in seen
        seen.add((core, around))
        if again or kinds[core] > 1:
            want.add((core, around, doc, at, again))
    got = pd.concat(suffix_dedup._repeats(rows[i : i + size] for i in range(0, len(rows), size)))
    assert sorted(got.itertuples(index=False, name=None)) == sorted((c, d, a, g) for c, _, d, a, g in want)


def test_simhash_groups(docs, none, texts):
    prints = []
    for x in texts:
        words = (x or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum((2 * sum(h >> k & 1 for h in hashes) > len(hashes)) << k for k in range(64)))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    assert simhash.near_duplicates(none).count() == 0


def test_near_pairs_are_all_pairs_within_the_radius():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    values = np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)) for _ in range(3))])
    run = np.sort(rng.integers(0, 3, len(values)))
    got = sorted((int(a), int(b)) for x, y in simhash.near_pairs(values, run) for a, b in zip(x, y, strict=True))
    assert got == [(i, j) for i in range(len(run)) for j in range(i + 1, len(run)) if run[i] == run[j] and int(values[i] ^ values[j]).bit_count() <= 3]


def test_repeated_lines_go(docs, none, texts):
    earlier, want = [], set()
    for i, x in enumerate(texts):
        for n, line in enumerate((x or "").split("\n")):
            words = frozenset(WORD.findall(line))
            if words:
                if any(len(words & w) >= 0.8 * len(words | w) for w in earlier):
                    want.add((i, n))
                earlier.append(words)
    lines = line_dedup.repeated_lines(docs).cache()
    assert {tuple(r) for r in lines.collect()} == want
    left = {r.doc_id: r.text for r in line_dedup.drop_lines(docs, lines).collect()}
    assert left == {i: x if x is None else "\n".join(y for n, y in enumerate(x.split("\n")) if (i, n) not in want) for i, x in enumerate(texts)}
    assert line_dedup.repeated_lines(none).count() == 0


def test_short_lines_repeat_too(spark):
    texts = ["All rights reserved.\n\nHome", "Home\n \nall rights reserved.", "\nAll rights reserved.\nHome page", "one two three four five", "five four three two"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(1, 0), (2, 1), (4, 0)}


def test_lines_of_a_frequent_word_meet_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TILE", 8)
    monkeypatch.setattr(line_dedup, "TRIES", 1)
    likeliest = line_dedup._likeliest

    def watched(threshold):
        pairs = likeliest(threshold)

        def run(batches):
            for rows in batches:
                most.add(int(rows.groupby(["word", "tile"]).size().max()) if len(rows) else 0)
                yield from pairs(iter([rows]))

        return run

    most = spark.sparkContext.accumulator(0, Largest())
    monkeypatch.setattr(line_dedup, "_likeliest", watched)
    rng = random.Random(6)
    names, fixed = [f"n{i}" for i in range(60)], "this page was last changed by our staff on".split()
    lines = [" ".join([*fixed[: rng.randint(6, 9)], *rng.sample(names, rng.randint(1, 3))]) for _ in range(200)]
    want, earlier = set(), []
    for i, line in enumerate(lines):
        words = {*line.split()}
        if any(len(words & w) >= 0.8 * len(words | w) for w in earlier):
            want.add((i, 0))
        earlier.append(words)
    docs = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == want
    assert 20 < len(want) < 190
    assert 0 < most.value < 30


def test_lines_are_chosen_before_their_words_are_listed(spark, monkeypatch):
    cut, plans = line_dedup.cut_lineage, []

    def watched(spark, rows, purpose):
        if purpose == "open-postings":
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return cut(spark, rows, purpose)

    monkeypatch.setattr(line_dedup, "cut_lineage", watched)
    monkeypatch.setattr(line_dedup, "TILE", 2)
    docs = spark.createDataFrame([(i, f"rare{i // 3} common{i % 3}") for i in range(12)], "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).count() == 0
    assert plans and all(plan.index("posexplode") < plan.index("Join") for plan in plans)  # the plan's last step comes first


def test_packing_holds_every_token_once(docs, none, texts):
    spec = tokenizer_json("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    rows = packing.pack(docs, spec, sequence=256, keep_ids=True).toPandas()
    for i, own in rows.groupby("doc_id"):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        own = own.sort_values("start")
        assert [t for part in own["ids"] for t in part] == ids
        assert own["start"].tolist() == [*range(0, len(ids), 256)]
        assert set(own["doc_tokens"]) == {len(ids)}
        assert all(zlib.crc32(np.array(p, "<u4").tobytes()) == c for p, c in zip(own["ids"], own["ids_crc32"], strict=True))
    assert set(rows["doc_id"]) == set(range(len(texts)))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 256
    assert packing.pack(none, spec).count() == 0


@pytest.mark.parametrize("histogram", [{300: 10_000}, {1: 50_000}, {**{n: 3 for n in range(1, 4097)}, 300: 20_000}])
def test_pieces_of_a_frequent_length_share_sequences(histogram):
    runs = packing.shortest_pack_first(histogram, 4096)
    rows = runs.loc[runs.index.repeat(runs["n"])]
    nth = rows.groupby(level=0).cumcount()
    rows = rows.assign(rank=rows["rank"] + nth, sequence_id=rows["sequence_id"] + nth).sort_values(["sequence_id", "offset"])
    assert all(sorted(own) == [*range(histogram[length])] for length, own in rows.groupby("length")["rank"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (rows["offset"] == before).all() and (rows["offset"] + rows["length"]).max() <= 4096
    full = sum(length * n for length, n in histogram.items()) / 4096
    assert rows["sequence_id"].nunique() <= 1.06 * full + 1


def test_token_counts_are_the_librarys(docs, texts):
    spec = tokenizer_json("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    got = {r[0]: r[1] for r in docs.select("doc_id", token_counts.token_count(spec)("text")).collect()}
    assert got == {i: len(library.encode(x or "", add_special_tokens=False).ids) for i, x in enumerate(texts)}


def test_pieces_are_the_librarys_and_decode_to_the_text(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = SentencePieceProcessor(model_proto=model)
    ids = pieces.encode_pieces(model)("text")
    got = {r[0]: (r[1], r[2]) for r in docs.select("doc_id", ids, pieces.decode_pieces(model)(ids)).collect()}
    assert got == {i: (library.encode(x or ""), x or "") for i, x in enumerate(texts)}
    stream = pieces.PieceModel(model)
    stream.by_word = False  # one stream over the whole text
    assert all(stream.encode(x).tolist() == library.encode(x) for x in texts if x)


def test_next_text_and_fingerprints(docs, none, texts):
    rows = {r.doc_id: r.next_text for r in with_next_text(docs).collect()}
    assert rows == {i: texts[i - 1] for i in range(len(texts))}
    assert with_next_text(none).count() == 0
    long = " ".join(f"w{i * 7919 % 10007}" for i in range(3000))
    a, b = fingerprints.sketch(long), fingerprints.sketch(long[: len(long) // 4])
    near, contained = fingerprints.likeness(a, b)
    assert abs(near - 0.25) < 0.06 and contained > 0.95
    assert (fingerprints.merge(a, b) == a).all()
    assert fingerprints.likeness(fingerprints.sketch(None), fingerprints.sketch("")) == (1.0, 1.0)


def test_quality_counts(docs, texts):
    got = {r[0]: tuple(r[1]) for r in docs.select("doc_id", quality.text_counts("text")).collect()}
    for i, x in enumerate(texts):
        words, lines = WORD.findall(x or ""), [line for line in (x or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        again = {k + n for k, w in enumerate(windows) if count[w] > 1 for n in range(5)}
        assert got[i] == (len(words), sum(map(len, words)), sum((x or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_quality_ratio_tells_junk_from_trusted_text(spark):
    rng = random.Random(2)
    prose = [" ".join(rng.choices(["river", "stone", "garden", "window", "morning", "letter"], k=400)) for _ in range(300)]
    junk = ["&&& ".join(rng.choices(["zqx", "kkw", "vvj"], k=400)) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(prose + junk)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)], "doc_id long, quality int")
    model = quality.fit_ratio(docs, labels)
    assert min(map(model.score, prose)) > -0.1 > max(map(model.score, junk))
    assert model.score(None) == model.score("") == 0


def test_quality_ratio_counts_every_trusted_text(spark):
    texts = [f"river {i * 7919 % 100003}" for i in range(21_000)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    counts = np.zeros(1 << quality.BITS)
    for x in texts:
        np.add.at(counts, quality.ngram_buckets(x, quality.SIZES, quality.BITS), 1)
    corpus = (counts + 1) / (counts + 1).sum()
    good = (counts + quality.PRIOR * corpus) / (counts.sum() + quality.PRIOR)
    model = quality.fit_ratio(docs, docs.selectExpr("doc_id", "1 as quality"))
    assert np.allclose(model.ratio, np.log(good / corpus), atol=1e-6)


def test_toxicity_on_held_out_and_misspelt_words():
    # insults and texts are made up for this test
    rng = random.Random(3)
    plain = [a + b for a in ("gar", "mor", "win", "let", "riv", "sto") for b in ("den", "ning", "dow", "ter", "er", "ne")]

    def text(bad):
        return " ".join(rng.choices(plain, k=60) + rng.choices(bad, k=2) if bad else rng.choices(plain, k=62))

    labels = [i % 4 == 0 for i in range(400)]
    model = toxicity.fit([text(["worthless", "idiotic"] if x else []) for x in labels], labels)
    assert np.mean([model.score(text(["worthles", "idiotik"])) >= 0.5 for _ in range(50)]) > 0.9
    assert np.mean([model.score(text([])) >= 0.5 for _ in range(50)]) < 0.1
    assert model.score(None) == model.score("") < 0.5
    assert toxicity.fit([], []).score("anything") == 0.5


def test_url_verdicts(spark):
    urls = ["http://A.Example.ORG/es/1?q", "https://example.org/en/12#x", "https://x.org", "http://shop.com/de/9", "http://notexample.org/es/1", None, "no scheme", "https://big-casino-win.example.net/en/1", "https://www.libraries.example.net/en/3"]
    labels, known = zip(*url_filter.LABELLED_URLS, strict=True)
    model = url_filter.fit([*map(url_filter.split_url, known)], [*labels])
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, model).orderBy("page_id").collect()]
    assert got == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"), ("x.org", "", None, "allow"),
        ("shop.com", "/de/9", "com/de/", "block"), ("notexample.org", "/es/1", "org/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("big-casino-win.example.net", "/en/1", None, "block"), ("www.libraries.example.net", "/en/3", None, "allow"),
    ]
    odd = [model.score(*url_filter.split_url(u)) >= 0.5 for u in known]
    assert np.mean(np.array(odd) == np.array(labels)) > 0.95


def test_url_model_knows_kinds_of_bad_hosts_beyond_its_table():
    # hosts are made up for this test
    bad = ["cheap-backlinks.example.net", "the-link-farm.example.org", "email-spammers.example.com", "content-farms.example", "instant-payday-loan.example.com", "replica-rolex.example.net", "casino-bonus.example.org", "free-porn-tube.example"]
    good = ["gardens.example.net", "the-historian.example.org", "emily-parker.example.com", "farmhouse.example", "institute.example.com", "republic.example.net", "cassini-mission.example.org", "free-church.example"]
    labels, known = zip(*url_filter.LABELLED_URLS, strict=True)
    assert not any(host in url for url in known for host in bad + good)
    model = url_filter.fit([*map(url_filter.split_url, known)], [*labels])
    blocked = [model.score(host, "/en/7") >= 0.5 for host in bad + good]
    assert sum(blocked[: len(bad)]) >= 7 and sum(blocked[len(bad) :]) <= 1
