"""The corpus operators against brute force, exact round trips, SQL and
held-out labels."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from carelens.llm import (
    exact_dedup, language_id, line_dedup, near_dedup, pieces, quality_rules, sharding,
    source_mixing, toxicity, url_filter,
)


def _words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.mark.parametrize("query, sql", [
    (exact_dedup.document_copies, exact_dedup.DOCUMENT_COPIES_SQL),
    (line_dedup.document_lines, line_dedup.DOCUMENT_LINES_SQL)])
def test_equals_sql(spark, odd, query, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM read_parquet('{odd}/documents.parquet')")
    assert sorted(map(tuple, query(spark, odd).collect())) == sorted(con.sql(sql).fetchall())


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    right = language_id.document_languages(spark, sf001).where("held_out").join(truth, "doc_id") \
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_pieces_equal_the_library_and_decode_to_the_text():
    codec = pieces.load_codec()
    library = sentencepiece.SentencePieceProcessor(model_proto=codec.model)
    rng = random.Random(3)
    texts = ["".join(rng.choices("abeinrst  \n\t.é漢😀", k=rng.randrange(60))) for _ in range(500)]
    texts += ["", " ", "  The internationalisation\n\nof <s> 0x0A  "]
    encoded = [ids.tolist() for ids in codec.encode(texts)]
    assert encoded == library.encode(texts)
    assert codec.decode(pa.array(encoded, pa.list_(pa.int32()))) == texts


def test_decoding_through_spark(spark):
    """NULL, empty and ids of bytes that are no text, in several batches."""
    codec = pieces.load_codec()
    texts = {1: None, 2: "", 3: " a  b\n", 4: "漢字 é😀", 5: "plain words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    encoded = pieces.encode_documents(docs, codec)
    broken = spark.createDataFrame([(6, [codec.byte_ids[0xE6], codec.byte_ids[0x41]])], encoded.schema)
    decoded = pieces.decode_documents(encoded.union(broken).coalesce(2), codec).collect()
    assert {r.doc_id: r.decoded for r in decoded} == texts | {6: "\ufffdA"}


def test_text_counts():
    text = "a b c\na b c\n \nx#y é$"
    assert quality_rules.measure_text(text) == (8, 11, 2, 3, 1, 6)
    assert quality_rules.measure_text(None) == (0,) * 6


def test_quality_limits_follow_the_source(spark, make_docs):
    """Symbols that are usual in one source are rejected in another."""
    rng = random.Random(1)
    plain = [" ".join(_words(rng, 80)) for _ in range(60)]
    tables = [" | ".join(_words(rng, 80)) for _ in range(60)]
    docs = make_docs(plain + tables[:1], source="prose").union(
        make_docs(tables[1:], source="tables", first_id=100))
    # Small groups share their language's sketch, so each source is a language here.
    docs = docs.withColumn("lang", F.col("source"))
    kept = {r.doc.doc_id: r.kept for r in quality_rules.judge_quality(docs).collect()}
    assert [i for i, k in kept.items() if not k] == [61]


def test_small_source_has_limits_of_its_own(spark, make_docs):
    """Sixty tables in a language of prose stay; one among prose does not."""
    rng = random.Random(1)
    plain = [" ".join(_words(rng, 80)) for _ in range(240)]
    tables = [" | ".join(_words(rng, 80)) for _ in range(61)]
    docs = make_docs(plain + tables[:1], source="prose").union(
        make_docs(tables[1:], source="tables", first_id=1000))
    judged = quality_rules.judge_quality(docs).where("NOT kept").collect()
    assert [r.doc.doc_id for r in judged] == [241]


def test_repeated_lines_and_phrases_are_rejected(spark, make_docs):
    """The repetitive texts are made up for the test."""
    rng = random.Random(6)
    menu = lambda long, short: "\n".join(
        " ".join(_words(rng, 12)) + "\nmenu" * (k < short) for k in range(long))
    passage = _words(rng, 20)
    phrases = " ".join(_words(rng, 30) + passage + _words(rng, 30) + passage)
    docs = make_docs([" ".join(_words(rng, 80)) for _ in range(40)]
                     + [menu(6, 4), menu(10, 10), phrases])
    judged = quality_rules.judge_quality(docs).where("NOT kept").collect()
    assert [(r.doc.doc_id, r.base_failed) for r in judged] == [(42, False), (43, False)]


def test_mix_meets_all_targets(spark):
    rng = random.Random(2)
    rows = [(s, l, t, rng.randrange(1, 10_000)) for s in "abcde" for l in ("de", "en") for t in "xyz"]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    targets = {"source": dict(zip("abcde", (1, 2, 3, 2, 2))), "lang": {"de": 3, "en": 1},
               "topic": dict(zip("xyz", (1, 1, 2)))}
    shares = [spark.createDataFrame([(k, float(v)) for k, v in t.items()], f"{d} string, share double")
              for d, t in targets.items()]
    out = source_mixing.rake(cells, *shares).collect()
    for dimension, wanted in targets.items():
        sums = Counter()
        for r in out:
            sums[r[dimension]] += r.tokens * r.weight
        for value, share in wanted.items():
            assert sums[value] == pytest.approx(share / sum(wanted.values()), rel=1e-2)


def test_mix_of_sources_of_one_language_each(spark, caplog):
    """Shares of sources and languages contradict each other here."""
    sizes = {("a", "en"): 5000, ("b", "en"): 4000, ("c", "en"): 3000, ("d", "de"): 4000, ("e", "fr"): 2000}
    cells = spark.createDataFrame([(s, l, "general", n) for (s, l), n in sizes.items()],
                                  "source string, lang string, topic string, tokens long")
    shares = [source_mixing.even_shares(cells, d) for d in ("source", "lang", "topic")]
    found = {r.source: r.tokens * r.weight for r in source_mixing.rake(cells, *shares).collect()}
    total = sum(n ** source_mixing.EVENNESS for n in sizes.values())
    for (source, _), n in sizes.items():
        assert found[source] == pytest.approx(n ** source_mixing.EVENNESS / total)
    assert "cannot all be met" in caplog.text


def test_url_rules(spark):
    urls = ["http://a.org/x", "https://B.Example.org/en/12?q", "http://x.com/p.org/", "http://org?x",
            "http://my-casino.net", "a.org/x", None, "http://com/fr/", "http://w.example.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = url_filter.rule_table(spark, url_filter.SITE_RULES, url_filter.HOST_WORDS)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in url_filter.filter_urls(pages, rules).collect()}
    assert [found[k] for k in range(9)] == [
        ("a.org", "/x", "org/", "allow"),
        ("b.example.org", "/en/12", "example.org/en/1", "block"),
        ("x.com", "/p.org/", None, "allow"), ("org", "", None, "allow"),
        ("my-casino.net", "", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("com", "/fr/", "com/fr/", "allow"), ("w.example.org", "/es/", "example.org/es/", "block")]


def test_shards_fit(spark, make_docs, tmp_path):
    rng = random.Random(4)
    docs = make_docs(["x" * rng.randrange(400) for _ in range(500)] + ["y" * 5000])
    sharding.write_shards(docs, str(tmp_path / "shards"), limit=3000)
    sizes = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").agg(
        F.count("*").alias("docs"), F.sum(F.length("text")).alias("bytes")).collect()
    assert sum(r.docs for r in sizes) == 501
    assert all(r.bytes <= 3000 or r.docs == 1 for r in sizes) and len(sizes) < 100


def test_toxic_sentences_are_found():
    """The insult is made up; labels are given per document only."""
    rng = random.Random(5)
    texts, labels = [], []
    for k in range(400):
        sentences = [" ".join(_words(rng, 8)) for _ in range(5)]
        if k % 4 == 0:
            sentences[rng.randrange(5)] += " blorkhead now"
        texts.append(". ".join(sentences))
        labels.append(int(k % 4 == 0))
    model = toxicity.fit(texts[:300], labels[:300])
    for text, label in zip(texts[300:], labels[300:]):
        score, found = model.score(text)
        assert (score >= 0.5) == bool(label)
        assert ["blorkhead" in text[a:b] for a, b, _ in found] == [True] * label


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(1)
    bags, truth = [], []
    for _ in range(300):
        items = rng.integers(0, 2 ** 63, 40).astype(np.uint64)
        a = rng.integers(1, 9, 40)
        b = np.where(rng.random(40) < 0.6, a, rng.integers(1, 9, 40))
        bags += [np.repeat(items, a), np.repeat(items, b)]
        truth.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    signed = near_dedup.signatures(bags)
    assert abs((signed[::2] == signed[1::2]).mean(axis=1) - truth).mean() < 0.05
    assert abs(((signed[::2] == signed[1::2]).mean(axis=1) - truth).mean()) < 0.01


def test_near_groups_equal_brute_force(spark, make_docs):
    rng = random.Random(7)
    texts = []
    for _ in range(12):
        base = _words(rng, 150)
        for edits in (0, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(150)] = "edited" + str(rng.randrange(10 ** 6))
            texts.append(" ".join(copy))
    texts += texts[:5]
    bags = [Counter(zip(*[t.split()[k:] for k in range(5)])) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for k in range(i):
            if (bags[i] & bags[k]).total() >= 0.8 * (bags[i] | bags[k]).total():
                label = [label[k] if x == label[i] else x for x in label]
    groups = lambda pairs: {frozenset(i for i, g in pairs if g == x) for x in {g for _, g in pairs}}
    found = [(r.doc.doc_id - 1, r.group_id) for r in near_dedup.mark_near_copies(
        make_docs(texts)).collect()]
    assert groups(found) == groups(list(enumerate(label)))


def test_near_copies_are_found_in_a_family_of_similar_texts(spark, make_docs):
    """Letters from one template are alike to 0.78, a few pairs to over 0.8."""
    rng = random.Random(8)
    template = _words(rng, 304)
    endings = [_words(rng, 42) for _ in range(240)]
    for k in range(0, 24, 2):
        endings[k + 1][:10] = endings[k][:10]
    docs = make_docs([" ".join(template + ending) for ending in endings])
    groups = Counter(r.group_id for r in near_dedup.near_groups(docs).collect())
    assert Counter(groups.values()) == {2: 12, 1: 216}


def test_remaining_pairs_are_compared_across_blocks(spark, make_docs, monkeypatch):
    """The full comparison alone finds every pair, however a bucket is cut."""
    monkeypatch.setattr(near_dedup, "BLOCK", 15)
    monkeypatch.setattr(near_dedup, "FEWEST", 2)
    monkeypatch.setattr(near_dedup, "_links_to_first", lambda members, bags, labels:
                        members.selectExpr("doc_id AS a", "doc_id AS b").limit(0))
    rng = random.Random(9)
    template = _words(rng, 304)
    endings = [_words(rng, 42) for _ in range(60)]
    for k in range(0, 24, 2):
        endings[k + 1][:10] = endings[k][:10]
    docs = make_docs([" ".join(template + ending) for ending in endings])
    groups = Counter(r.group_id for r in near_dedup.near_groups(docs).collect())
    assert Counter(groups.values()) == {2: 12, 1: 36}


def test_large_family_is_joined_with_few_comparisons(spark, make_docs, monkeypatch):
    """Each of 2,000 near copies meets one document per band at most, and the
    comparison of all remaining pairs has nothing left to do."""
    rng = random.Random(10)
    base = _words(rng, 100)
    texts = [" ".join(base[:k % 100] + [f"edit{k}"] + base[k % 100 + 1:]) for k in range(2000)]
    links, joined = [], near_dedup._joined
    monkeypatch.setattr(near_dedup, "_joined", lambda found: links.append(found[-1]) or joined(found))
    monkeypatch.setattr(near_dedup, "SHARE", 100)
    groups = near_dedup.near_groups(make_docs(texts))
    assert groups.select("group_id").distinct().count() == 1
    assert sum(found.count() for found in links) <= 2000 * near_dedup.BANDS
    assert len(links) == 1
