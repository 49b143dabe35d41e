"""Very long texts, repeated ids and texts that are measured once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carelens.llm import line_dedup, quality_rules, toxicity
from carelens.llm.common import id_hash_remainder


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    return docs, labels


def test_length_alone_is_not_toxic(labelled):
    docs, labels = labelled
    model = toxicity.learn_toxicity(docs, labels.where(id_hash_remainder(5) != 0))
    empty = model.score("")[0]
    assert model.score("zzqx. " * 10_000) == (pytest.approx(empty), [])
    clean = docs.join(labels.where("toxic = 0"), "doc_id").where("text IS NOT NULL").select("text").collect()
    joined = "\n".join(r.text for r in clean if model.score(r.text)[0] < 0.5)
    assert len(joined) > 500_000 and model.score(joined[:520_000])[0] < 0.5


def test_toxicity_of_held_out_documents(spark, sf001):
    base = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    found = toxicity.document_toxicity(spark, base).where("held_out").join(labels, "doc_id") \
        .groupBy("toxic").agg(F.avg("predicted").alias("flagged")).collect()
    flagged = {r.toxic: r.flagged for r in found}
    assert flagged[1] > 0.8 and flagged[0] < 0.02


def test_a_repeated_id_is_one_document(make_docs):
    line = "this line is longer than forty characters and shared"
    docs = make_docs([line]).union(make_docs([line])).union(make_docs([line])).union(make_docs([line])) \
        .union(make_docs([line], first_id=2))
    assert line_dedup.drop_repeated_lines(docs).agg(F.sum("cut.n_dropped")).first()[0] == 0


def test_texts_are_measured_once(make_docs):
    plan = quality_rules.judge_quality(make_docs(["a b"])).where("kept").select("doc.*") \
        ._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
