"""The text jobs and the corpus pipeline over a small made-up data folder, against plain Python."""

import hashlib
import random
import re
import zlib

import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skytrace.llm import jobs
from skytrace.llm.tokens import tokenizer_json
from skytrace.sources.tables import cut_lineage, new_work_dir

WORDS = [a + b for a in ("gar", "mor", "win", "let", "riv", "sto", "pla", "tri") for b in ("den", "ning", "dow", "ter", "er", "ne", "bel", "vin")]
INSULTS = ["worthless", "idiotic", "pathetic", "disgusting"]  # made up for this test


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def folder(spark):
    """A data folder of made-up tables; the texts and labels by document."""
    rng = random.Random(11)
    line = lambda n: " ".join(rng.choices(WORDS, k=n))
    texts = {i: "\n".join(line(rng.randint(9, 25)) for _ in range(rng.randint(2, 6))) for i in range(300)}
    toxic = {i for i in texts if i % 4 == 0}
    for i in toxic:
        texts[i] += " " + " ".join(rng.choices(INSULTS, k=6))
    passage = line(60)
    rare = lambda: " ".join(f"{w}{rng.randrange(10**6)}" for w in rng.choices(WORDS, k=40))
    texts |= {300: texts[1], 301: texts[1] + " again", 302: f"{rare()} {passage} {rare()}", 303: f"{rare()} {passage} {rare()}", 304: None, 305: "", 306: "one two", 307: line(2000)}
    root = new_work_dir(spark, "text-tables")
    docs = [(i, x, "en", "made up", None if x is None else len(x)) for i, x in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = pd.DataFrame({"doc_id": range(300), "quality": 1, "toxic": [int(i in toxic) for i in range(300)]})
    spark.createDataFrame(labels).write.parquet(f"{root}/labels.parquet")
    urls = ["http://A.example.org/es/1?x", "https://example.org/en/12", "https://shop.com/de/9#a", "https://x.fr.com/fr/", None, "nothing"]
    spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    spark.createDataFrame([(7, texts[2][:80])], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, toxic


def test_toxicity_is_not_learned_from_held_out_labels(spark, folder):
    root, texts, toxic = folder
    got = {r.doc_id: r for r in jobs.document_toxicity(spark, root).collect()}
    assert got.keys() == texts.keys()
    assert all(r.held_out == held_out(i) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for i, r in got.items())
    test = [i for i in range(300) if held_out(i)]
    assert sum((got[i].predicted == 1) == (i in toxic) for i in test) > 0.9 * len(test)
    other = new_work_dir(spark, "text-tables")
    spark.read.parquet(f"{root}/documents.parquet").write.parquet(f"{other}/documents.parquet")
    flipped = pd.DataFrame({"doc_id": range(300), "toxic": [int((i in toxic) != held_out(i)) for i in range(300)]})
    spark.createDataFrame(flipped).write.parquet(f"{other}/labels.parquet")
    assert {r.doc_id: r.score for r in jobs.document_toxicity(spark, other).collect()} == {i: r.score for i, r in got.items()}


def test_edited_texts_and_their_likeness(spark, folder):
    root, texts, _ = folder
    order = sorted(texts, reverse=True)
    follower = dict(zip(order, [*order[1:], order[0]], strict=True))
    got = {r.doc_id: r for r in jobs.edited_fingerprints(spark, root).collect()}
    for i, x in texts.items():
        x, after = x or "", texts[follower[i]] or ""
        cut = len(x) // 3
        edited = x[: len(x) - cut] + after[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(x), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
        assert (got[i].fingerprint == got[i].edited_fingerprint) >= (edited == x)
    assert got[1].fingerprint == got[300].fingerprint
    long = [got[i] for i, x in texts.items() if x and len(x) > 400]
    assert sum(r.near_edited for r in long) > sum(r.near_next for r in long) + 0.3 * len(long)


def test_base_rules_of_quality(spark, folder):
    root, texts, _ = folder
    for r in jobs.document_quality(spark, root).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        assert r.n_words == len(words)
        assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_token_counts_and_urls(spark, folder):
    root, texts, _ = folder
    tokenizer = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    for r in jobs.document_token_counts(spark, root).collect():
        n = len(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 1024)
    urls = {r.page_id: (r.host, r.path, r.rule) for r in jobs.judged_urls(spark, root).collect()}
    assert urls == {0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "/en/12", "example.org/en/1"), 2: ("shop.com", "/de/9", "com/de/"), 3: ("x.fr.com", "/fr/", "com/fr/"), 4: ("", "", None), 5: ("", "", None)}


def test_groups_and_ranks(spark, folder):
    root, _, _ = folder
    groups = {r.doc_id: r for r in jobs.document_shingle_duplicates(spark, root).collect()}
    assert groups[300].component_id == groups[301].component_id == 1 and not groups[300].kept and groups[1].kept and groups[304].kept
    ranked = jobs.ranked_documents(spark, root).orderBy("rank").collect()
    assert len(ranked) == 50 and [r.rank for r in ranked] == [*range(1, 51)]


def test_pipeline_keeps_clean_text_and_drops_the_rest(spark, folder):
    root, texts, toxic = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(spark, stage(spark, docs, root), "stage-test")
        if name != "packing":
            assert docs.columns == columns
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
            assert all(r.n_chars == len(r.text) for r in docs.where("text is not null").collect())
    clean = {i for i in range(300) if i not in toxic}
    assert len(toxic & kept["toxicity"].keys()) < 0.1 * len(toxic) and len(clean & kept["toxicity"].keys()) > 0.95 * len(clean)
    lines = kept["line dedup"]
    assert not {300, 304, 305} & lines.keys()  # nothing is left of a copy, and nothing was in the others
    assert all(lines[i] == texts[i] for i in (2, 3, 302) if i in lines)
    assert kept["SimHash near-dedup"].keys() <= lines.keys()
    shared = set.intersection(*({texts[i][k : k + 100] for k in range(len(texts[i]) - 99)} for i in (302, 303)))
    last = kept["suffix-array dedup"]
    assert shared and any(w in last[302] for w in shared) and not any(w in last[303] for w in shared)
    tokenizer = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json"))
    packed = docs.toPandas()
    assert packed.groupby("doc_id").length.sum().to_dict() == {i: len(tokenizer.encode(x or "", add_special_tokens=False).ids) + 1 for i, x in last.items()}
    assert packed.groupby("sequence_id").length.sum().max() <= 4096
