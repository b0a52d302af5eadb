"""Turns raw documents into training data: five stages, each written to Parquet before the next.

Every stage is a function of (spark, documents, folder of the tables) and works on all
documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.benchmark_leaks import find_leaks
from skyledger.llm.common import read_table
from skyledger.llm.language_id import identify_languages, train_languages
from skyledger.llm.similar_documents import similar_components
from skyledger.llm.source_mix import mix_sources
from skyledger.llm.token_shards import pack_documents
from skyledger.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language the corpus knows; texts without letters or far from all languages go."""
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    return identify_languages(whole, train_languages(docs)).where("not rejected").select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of similar ones."""
    dropped = similar_components(docs).where("node != component").select("node")
    return docs.join(dropped, docs["doc_id"] == dropped["node"], "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share of the words."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token shards of the mix, listed by document."""
    return pack_documents(spark, docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
    ("token ids", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the documents of ``folder``."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
