"""The corpus jobs applied to whole tables, with digests in place of texts.

Each function takes a data folder and returns one row per document or page;
``digest`` columns let two runs be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from ..sources.tables import read_table
from .decontamination import contamination
from .line_dedup import drop_repeated_lines
from .mixing import mixing_plan
from .passage_dedup import drop_repeated_passages
from .quality import scored, train
from .secrets import secret_spans
from .simhash import near_duplicates
from .span_dedup import drop_repeated_spans
from .token_ids import read_documents, write_token_ids
from .warc import archived


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after removal of the lines that many documents repeat."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the class of its near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def repeated_passages_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after removal of 400-byte passages that occur elsewhere."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_spans_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after removal of 20-word spans that occur earlier."""
    return drop_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing_plan(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "shards"
    )


#: A fifth of the documents never teach the classifier.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
GOOD_SCORE = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of them is held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels").where(f"not ({HELD_OUT})"))
    return scored(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number and places of the secrets in every document."""
    found = secret_spans(read_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s.decoded)

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(written(plain), 256).alias("base_sha256"), written("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its web archive holds it, in the order of the index."""
    return archived(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "stretch", "position"
    )


#: The id that closes every document.
END_ID = 2


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the token ids of every document lie in the files that they are written
    to, as read back.  The tokenizer's folder is TOKENIZER_DIR unless given."""
    path = fresh_path(spark, "token_ids")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_ids(read_table(spark, data_dir, "documents"), path, tokenizer, END_ID)
    return read_documents(spark, path)
