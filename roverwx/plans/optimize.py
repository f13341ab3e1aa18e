"""Typing the consolidated rows and storing them as Parquet tables.

``clean_derived`` and ``clean_calibrated`` are pure column expressions
(``df.transform``-able): solar times parsed to a time of day, the sol token
read as a small integer (-1 when unknown), measurements narrowed to single
precision.  The clock stays double, because single precision would merge
neighbouring ticks.  ``upsert_sols`` merges a new delivery into a stored
table by rewriting only the partitions of the delivered sols with dynamic
partition overwrite, which is in place and gives the same table when rerun.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roverwx import defaults as D
from roverwx.functions.names import sol_number
from roverwx.functions.solartime import parse_lmst, parse_ltst
from roverwx.plans.consolidate import ATS_FIELDS, RDS_FIELDS
from roverwx.session import stored
from roverwx.sources.sinks import write_clustered

DERIVED_TABLE_COLUMNS = ["SCLK", *D.DERIVED_MEASUREMENTS, "sol", "LTST_datetime"]
CALIBRATED_TABLE_COLUMNS = ["SCLK", *ATS_FIELDS, *RDS_FIELDS, "sol", "LMST_ats_datetime", "LTST_ats_datetime",
                            "LMST_rds", "LTST_rds"]


def stored_sol(text_col: str = "sol"):
    """The sol token as smallint, -1 when missing or unreadable."""
    return F.coalesce(sol_number(F.col(text_col).cast("string")).try_cast("smallint"), F.lit(-1).cast("smallint"))


def clean_derived(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Consolidated derived rows to the stored derived schema (one output row per input row)."""
    return df.select(
        F.col("SCLK").cast("double").alias("SCLK"),
        *[F.col(c).cast("float").alias(c) for c in D.DERIVED_MEASUREMENTS],
        stored_sol().alias("sol"),
        parse_ltst(F.col("LTST")).alias("LTST_datetime"),
        *(keep or []))


def clean_calibrated(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Consolidated calibrated rows to the stored calibrated schema.

    The ATS mean solar time needs a fraction; the ATS true solar time is read
    in the same form, or else as the ``SSSS HH:MM:SS`` form.  Missing RDS time
    texts become ''.
    """
    return df.select(
        F.col("SCLK").cast("double").alias("SCLK"),
        *[F.col(c).cast("float").alias(c) for c in ATS_FIELDS + RDS_FIELDS],
        stored_sol().alias("sol"),
        parse_lmst(F.col("LMST_ats")).alias("LMST_ats_datetime"),
        F.coalesce(parse_lmst(F.col("LTST_ats")), parse_ltst(F.col("LTST_ats"))).alias("LTST_ats_datetime"),
        F.coalesce(F.col("LMST_rds"), F.lit("")).alias("LMST_rds"),
        F.coalesce(F.col("LTST_rds"), F.lit("")).alias("LTST_rds"),
        *(keep or []))


def narrow_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Number ``columns`` as smallint if all values are whole and fit below 32767, as int if whole and fitting, else as float.

    One aggregate over the whole table decides for every column.
    """
    if not columns:
        return df
    found = df.agg(*[F.struct(F.min(c).alias("least"), F.max(c).alias("most"), F.coalesce(F.bool_and(F.col(c) == F.floor(c)), F.lit(True)).alias("whole")).alias(c)
                     for c in columns]).first()
    fits = lambda v, most: -most <= (v.least or 0) and (v.most or 0) < most
    kind = lambda v: "smallint" if v.whole and fits(v, 32767) else "int" if v.whole and fits(v, (1 << 31) - 1) else "float"
    return df.withColumns({c: F.col(c).cast(kind(found[c])) for c in columns})


def conform(df: DataFrame, schema) -> DataFrame:
    """``df`` with exactly the fields of ``schema``: cast by name, typed nulls for absent ones."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


PART, SOURCE = "_part", "_source"
SOLS_PER_PARTITION = 16


def _partitioned(df: DataFrame) -> DataFrame:
    """``df`` with the partition of each row: its group of sols, or one partition for unknown sols."""
    group = F.concat(F.lit("g"), F.floor(F.col("sol") / SOLS_PER_PARTITION).cast("string"))
    return df.withColumn(PART, F.when(F.col("sol") == -1, F.lit("unknown")).otherwise(group))


def last_version(spark: SparkSession, path: str) -> int | None:
    """Number of the last finished version of the table at ``path``; None if there is none."""
    try:
        return spark.read.parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    except AnalysisException:
        return None


def read_by_sol(spark: SparkSession, path: str) -> DataFrame:
    """The last finished version of the table at ``path``."""
    held = spark.read.parquet(f"{path}/versions").where(F.col("version") == last_version(spark, path)).select("run", PART)
    return spark.read.parquet(f"{path}/data").join(F.broadcast(held), ["run", PART], "left_semi").drop("run")


def _write_version(rows: DataFrame, path: str) -> None:
    """Write whole partitions beside the old ones, then name all that make up the new version in one last small file."""
    spark, before, run = rows.sparkSession, last_version(rows.sparkSession, path), uuid.uuid4().hex
    write_clustered(rows, f"{path}/data/run={run}", partition_by=[PART], mode="errorifexists")
    new = rows.select(PART).distinct().withColumn("run", F.lit(run))
    if before is not None:
        old = spark.read.parquet(f"{path}/versions").where(F.col("version") == before)
        new = new.unionByName(old.join(new.select(PART), PART, "left_anti").select(PART, "run"))
    new.withColumn("version", F.lit((before or 0) + 1)).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def store_by_sol(df: DataFrame, path: str) -> None:
    """Stores a new table partitioned by groups of sols, ready for sol-level merges.

    ``path`` must not hold a finished table yet; what a stopped attempt left is ignored.
    """
    if last_version(df.sparkSession, path) is not None:
        raise ValueError(f"{path} holds a table already")
    _write_version(_partitioned(df.withColumn(SOURCE, F.lit(None).cast("string"))), path)


def upsert_sols(new_rows: DataFrame, path: str) -> None:
    """Replaces every sol of ``new_rows`` in the table at ``path`` and adds the rest.

    ``new_rows`` carries the anchor file of each row as ``_source``.  Rows of an
    unknown sol (-1) replace only those that the same file brought before, so
    merging a file again, alone or in a larger delivery, repeats nothing.

    Only the partitions that hold a delivered sol are written again, from their
    other rows and the new ones.  Readers see the old version until all of them
    are, so a merge that stops half way changes nothing and can run again.
    """
    new = stored(_partitioned(new_rows), "merge-delivery")
    key = F.when(F.col("sol") >= 0, F.concat(F.lit("sol "), F.col("sol"))).otherwise(F.concat(F.lit("file "), F.col(SOURCE)))
    old = read_by_sol(new.sparkSession, path).join(F.broadcast(new.select(PART).distinct()), PART, "left_semi").withColumn("_key", key)
    kept = old.join(new.select(key.alias("_key")).distinct(), "_key", "left_anti").select(*new.columns)
    merged = stored(kept.unionByName(new), "merged-partitions")
    if not merged.isEmpty():
        _write_version(merged, path)


def merged_anchors(spark: SparkSession, path: str) -> DataFrame | None:
    """The anchors whose files the table at ``path`` holds, as last noted; None before the first merge."""
    try:
        noted = spark.read.parquet(f"{path}/anchors")
    except AnalysisException:
        return None
    return noted.where(F.col("merge") == noted.agg(F.max("merge")).first()[0])


def note_merged_anchors(chosen: DataFrame, path: str) -> None:
    """Note that the table at ``path`` holds the rows of all ``chosen`` anchors' files."""
    before = merged_anchors(chosen.sparkSession, path)
    number = 1 if before is None else (before.agg(F.max("merge")).first()[0] or 0) + 1
    chosen.select("anchor_path", "sol", "fingerprint", F.lit(number).alias("merge")).write.mode("append").parquet(f"{path}/anchors")
