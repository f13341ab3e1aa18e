"""From raw documents to shuffled training shards, stage by stage.

Every stage reads what the one before it kept, as a written table, so a stage
that fails runs again without the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roverwx.llm.classifier import fit_quality, graded
from roverwx.llm.common import whole_row, words_of
from roverwx.llm.decontamination import with_leaks
from roverwx.llm.mixing import mix_sources, repeated
from roverwx.llm.queries import SHARDS, document_ratings
from roverwx.llm.sharding import shuffle_into_shards, write_shards
from roverwx.llm.simhash import one_of_each
from roverwx.session import stored, work_dir
from roverwx.sources.tables import load


def packed(docs: DataFrame, *needed: str | Column) -> DataFrame:
    """Whole documents as ``row`` beside what an operator needs, so that its results replace no column of theirs."""
    return docs.select(whole_row(docs).alias("row"), "doc_id", *needed)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on the table ``labels``, rejects."""
    model = fit_quality(docs, document_ratings(load(spark, folder, "labels")), top=2)
    return graded(packed(docs, "text"), model).filter("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates by SimHash."""
    return one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the table ``benchmark``."""
    return with_leaks(packed(docs, "text"), load(spark, folder, "benchmark")).filter(F.size("leaks") == 0).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source at its target weight: rows repeat as often as the mix takes them."""
    sized = packed(docs, "source", F.size(words_of(F.col("text"))).alias("words"))
    return repeated(mix_sources(sized, F.col("words"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the mix into random order over the training shards."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents`` of ``folder``; the shards, written in their order, as one table."""
    docs = load(spark, folder, "documents")
    *stages, (name, last) = STAGES
    for own, stage in stages:
        docs = stored(stage(spark, docs, folder), f"corpus-{own}")
    path = work_dir(spark, f"corpus-{name}")
    write_shards(last(spark, docs, folder), path)
    return spark.read.parquet(path)
