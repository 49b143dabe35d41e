"""From raw documents to token ids: the corpus pipeline.

Rejects poor texts, keeps one of equal and of nearly equal texts, mixes the
sources and encodes what is left.  Each stage takes (spark, documents, folder
of tables); its result is written as Parquet and read again as the documents
of the next.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import read_table, stored
from carelens.llm.exact_dedup import mark_copies
from carelens.llm.near_dedup import mark_near_copies
from carelens.llm.pieces import encode_documents, load_codec
from carelens.llm.quality_rules import judge_quality
from carelens.llm.source_mixing import sample_mix


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return judge_quality(docs).where("kept").select("doc.*")


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mark_copies(docs).where("kept").select("doc.*")


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mark_near_copies(docs).where("kept").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sample_mix(docs).where("selected").select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(docs, load_codec()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("source_mixing", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
