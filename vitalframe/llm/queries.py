"""Corpus jobs over the tables ``documents``, ``labels`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.byte_bpe import token_ids
from vitalframe.llm.collocations import collocations
from vitalframe.llm.exact_dedup import exact_groups
from vitalframe.llm.minmax_dedup import near_duplicates
from vitalframe.llm.near_dedup import near_groups
from vitalframe.llm.packing import pack_documents
from vitalframe.llm.quality import QualityModel, fit_quality, quality_scores
from vitalframe.llm.repeated_passages import without_repeats
from vitalframe.llm.secret_scan import secret_spans, span_lists
from vitalframe.llm.sharding import balanced_shards
from vitalframe.llm.source_divergence import source_divergence
from vitalframe.llm.url_rules import judge_urls

#: Rules of the URL filter: action, host, path.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents outside the held-out fifth."""
    return fit_quality(table(spark, folder, "documents").where(~held_out()), table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document."""
    scores = quality_scores(table(spark, folder, "documents"), quality_model(spark, folder))
    return scores.select(F.col("id").alias("doc_id"), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"), "score", "predicted")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near copies of documents by their SimHash fingerprints."""
    groups = near_groups(table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group identical documents; the one with the largest id stays."""
    groups = exact_groups(table(spark, folder, "documents"), keep="largest")
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level tokens and back; digests of both."""
    tokens = token_ids(table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return tokens.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in every document."""
    spans = span_lists(secret_spans(table(spark, folder, "documents")))
    said = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    certain = F.filter("found", lambda s: s["kind"] != "token")
    return spans.select(
        F.col("id").alias("doc_id"), *map(count, ("assign", "access", "hex")), F.sha2(said(certain), 256).alias("base_sha256"), said(F.col("found")).alias("spans")
    )


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 400 bytes and more that occur elsewhere out of every document.

    A cut may split a letter of several bytes: ``kept_text`` has U+FFFD there.
    """
    cut = without_repeats(table(spark, folder, "documents"))
    return cut.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into shards of near equal bytes."""
    shards = balanced_shards(table(spark, folder, "documents"), SHARDS)
    return shards.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return judge_urls(table(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's word use lies from that of other sources and of its language."""
    return source_divergence(table(spark, folder, "documents"), min_docs=30, top=50)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that have 80 percent of their four-word shingles in common."""
    return near_duplicates(table(spark, folder, "documents"), shingle=4, similarity=80).withColumnRenamed("id", "doc_id")


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep the closest company."""
    return collocations(table(spark, folder, "documents"), least=100, top=2000)
