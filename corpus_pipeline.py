"""From raw documents to a shuffled training mix.

Each stage takes the documents that the one before it kept, as a table in the
shared work folder, and returns those that it keeps:

1. the quality classifier drops bad texts;
2. lines that many documents repeat go, but for one document;
3. one document of each class of near duplicates stays;
4. documents with passages of the benchmark go;
5. sources are mixed to their weights and dealt to shuffled shards.

``data_dir`` holds the tables documents (doc_id, text, lang, source, n_chars),
labels (doc_id, quality) and benchmark (item_id, text).  Documents without an
id pass all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.decontamination import contamination
from changestream.llm.line_dedup import drop_repeated_lines
from changestream.llm.mixing import mixed
from changestream.llm.quality import good_documents, train
from changestream.llm.queries import GOOD_SCORE, HELD_OUT
from changestream.llm.simhash import near_duplicates
from changestream.llm.tables import saved
from changestream.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a quality score of at least GOOD_SCORE."""
    labels = read_table(spark, data_dir, "labels").where(f"not ({HELD_OUT})")
    return good_documents(docs, train(docs, labels), GOOD_SCORE)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without their frequent lines."""
    return drop_repeated_lines(docs, counts=False).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    others = saved(near_duplicates(docs).where("doc_id <> component_id").select("doc_id"), "near_duplicates")
    return docs.join(others, "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(saved(found.where("n_hit > 0").select("doc_id"), "contaminated"), "doc_id", "left_anti")


def mix_of_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix: a row for each copy taken, with its shard."""
    return mixed(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mix_of_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix made from the documents of ``data_dir`` by all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
