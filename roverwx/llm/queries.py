"""The corpus operators applied to whole stored tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverwx.llm.classifier import fit_quality, graded
from roverwx.llm.common import words_of
from roverwx.llm.decontamination import with_leaks
from roverwx.llm.filter_audit import filter_interactions, mask_counts
from roverwx.llm.html_text import extracted_text
from roverwx.llm.lm_scoring import scored
from roverwx.llm.mixing import mix_sources
from roverwx.llm.nearest import nearest_rows
from roverwx.llm.quality_rules import quality_verdicts
from roverwx.llm.secrets import KINDS, secret_spans
from roverwx.llm.sharding import shard_of, shuffle_into_shards
from roverwx.llm.simhash import near_duplicates
from roverwx.sources.tables import load

SHARDS = 40


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at target weights takes."""
    docs = load(spark, folder, "documents").select("doc_id", "source", F.size(words_of(F.col("text"))).alias("words"))
    return mix_sources(docs, F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_ratings(labels: DataFrame) -> DataFrame:
    """Grades 0 to 2: one point for good quality and one for a text that is not toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether the quality classifier keeps it."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, document_ratings(load(spark, folder, "labels")), top=2)
    return graded(docs, model).drop("text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known formats and the places of all."""
    found = load(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id", *[count(k) for k in KINDS[:3]],
        F.sha2(listed(F.filter("spans", lambda s: s.kind != "entropy")), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = near_duplicates(load(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document in a random order, and its shard if there were one more."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item that they cover."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return with_leaks(docs, load(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document by models learned from four fifths of them."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    fifth = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    return scored(docs, held_out=fifth == 1)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    return quality_verdicts(load(spark, folder, "documents").select("doc_id", "lang", "source", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = load(spark, folder, "pages").select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    docs = load(spark, folder, "documents").select("doc_id", "source", "text")
    return filter_interactions(mask_counts(docs, load(spark, folder, "labels")), "ABCDE")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one."""
    return nearest_rows(load(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 100 == 0)
