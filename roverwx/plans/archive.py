"""Archive inspection: the product-file manifest and checks on the files.

All of these work on the file listing (one row per file) or aggregate the raw
product rows per file; none of them collects file lists to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roverwx import defaults as D
from roverwx.functions.clock import is_bad_clock, parse_clock
from roverwx.functions.names import PRODUCT_PATTERN, header_names, manifest_columns
from roverwx.functions.solartime import lmst_valid, ltst_valid

ANCHOR_OF_LEVEL = {"DER": "ANCILLARY", "CAL": "ATS"}
COMPANIONS_OF_LEVEL = {"DER": D.DERIVED_COMPANIONS, "CAL": D.CALIBRATED_COMPANIONS}


def discover_files(product_files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Manifest of product CSVs: ``(path, dir, sol, level, sensor, version, bytes, modified_at)`` and columns to ``keep``."""
    parsed = product_files.where(F.col("file_name").rlike(PRODUCT_PATTERN))
    cols = manifest_columns(F.col("file_name"))
    return parsed.select("path", "dir", cols["sol"].alias("sol"), cols["level"].alias("level"),
                         cols["sensor"].alias("sensor"), cols["version"].alias("version"), "bytes",
                         F.col("modified_at").cast("timestamp_ntz").alias("modified_at"), *keep)


def archive_size_report(product_files: DataFrame) -> DataFrame:
    """Files and bytes per (level, sensor), and one 'other' row for everything else."""
    cols = manifest_columns(F.col("file_name"))
    is_product = F.col("file_name").rlike(PRODUCT_PATTERN)
    tagged = product_files.select(
        F.when(is_product, cols["level"]).otherwise(F.lit("other")).alias("level"),
        F.when(is_product, cols["sensor"]).otherwise(F.lit("other")).alias("sensor"),
        F.coalesce(F.col("bytes"), F.lit(0)).alias("bytes"))
    agg = tagged.groupBy("level", "sensor").agg(F.count(F.lit(1)).alias("n_files"),
                                                F.sum("bytes").cast("long").alias("bytes"))
    return agg.select("level", "sensor", "n_files", "bytes", (F.col("bytes") / float(1024 ** 3)).alias("gib"))


def storage_sizes(spark, locations: dict[str, str]) -> DataFrame:
    """``(format, n_files, bytes, gib)`` of written datasets, e.g. the CSV export and the Parquet table."""
    out = None
    for label, path in locations.items():
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .where(~F.regexp_extract("path", r"([^/]*)$", 1).rlike(r"^[._]"))
                 .select(F.col("length")))
        part = files.agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("long").alias("bytes"))
        part = part.select(F.lit(label).alias("format"), "n_files", F.coalesce("bytes", F.lit(0)).alias("bytes"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("gib", F.col("bytes") / float(1024 ** 3))


def table_version(df: DataFrame) -> str:
    """A fingerprint of the files behind a stored table; it changes when one is added or written anew."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(files.agg(F.bit_xor(F.xxhash64("*"))).first()[0])


def header_conformance(product_files: DataFrame) -> DataFrame:
    """Per product file: expected header names that are missing, extra names, and order.

    A thermal file needs its clock and any one of its three measurements.
    """
    files = discover_files(product_files, keep=("header",)).where(F.col("sensor").isin(list(D.REQUIRED_COLUMNS)))
    names = header_names(F.col("header"))
    literal = lambda values: F.array(*[F.lit(v) for v in values])
    expected = F.coalesce(*[F.when(F.col("sensor") == s, literal(columns)) for s, columns in D.REQUIRED_COLUMNS.items()])
    checked = files.select("path", "sensor", "header", names.alias("names"), expected.alias("expected")).select(
        "*", F.filter("expected", lambda c: F.array_contains("names", c)).alias("present"))
    thermal = F.col("sensor") == "TIRS"
    measured = F.size(F.array_intersect("present", literal(D.TIRS_MEASUREMENTS))) > 0
    absent = F.array_except("expected", "present")
    missing = F.when(thermal & measured, F.array_except(absent, literal(D.TIRS_MEASUREMENTS))).otherwise(absent)
    places = F.transform("present", lambda c: F.array_position("names", c))
    extra = F.filter("names", lambda c: ~F.array_contains("expected", c))
    listed = lambda values: F.array_join(F.array_sort(values), ",")
    empty = F.col("header").isNull()
    return checked.select(
        "path", "sensor", listed(F.when(empty, F.col("expected")).otherwise(missing)).alias("missing"),
        F.when(empty, "").otherwise(listed(extra)).alias("extra"),
        F.when(empty, False).otherwise((F.size(missing) == 0) & (places != F.array_sort(places))).alias("reordered"))


def clock_parse_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw product file: rows, missing clocks, unreadable clocks, fractional clocks, range."""
    union = None
    for df in raw.values():
        part = df.select("path", "SCLK")
        union = part if union is None else union.unionByName(part)
    v = parse_clock(F.col("SCLK"))
    return union.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("SCLK").isNull()).alias("n_null"),
        F.count_if(is_bad_clock(F.col("SCLK"))).alias("n_bad"),
        F.count_if(v.isNotNull() & (v != F.floor(v))).alias("n_fraction"),
        F.min(v).alias("min_clock"), F.max(v).alias("max_clock"))


def solar_time_parse_summary(anchors: list[DataFrame]) -> DataFrame:
    """Per anchor file: rows, and how many LTST and LMST texts are valid times of day."""
    union = None
    for df in anchors:
        part = df.select("path", "LTST", "LMST")
        union = part if union is None else union.unionByName(part)
    return union.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ltst_valid(F.col("LTST"))).alias("n_ltst_ok"),
        F.count_if(lmst_valid(F.col("LMST"))).alias("n_lmst_ok"))


def file_version_conflicts(product_files: DataFrame) -> DataFrame:
    """Folders holding several versions of one sol and sensor, and the version consolidation uses."""
    m = discover_files(product_files, keep=("file_name",))
    g = m.groupBy("dir", "sol", "level", "sensor").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.array_join(F.array_sort(F.collect_list("version")), ",").alias("versions"),
        F.max(F.struct("file_name", "path", "bytes")).alias("_chosen"))
    g = g.where(F.col("n_files") > 1)
    return g.select("dir", "sol", "level", "sensor", "n_files", "versions",
                    F.col("_chosen.path").alias("chosen_path"), F.col("_chosen.bytes").alias("chosen_bytes"),
                    (F.col("_chosen.bytes") == 0).alias("chosen_empty"))


def orphan_companions(product_files: DataFrame) -> DataFrame:
    """Companion files whose folder and sol have no anchor, so no consolidation reads them."""
    m = discover_files(product_files)
    anchor = F.lit(False)
    companion = F.lit(False)
    for level, sensor in ANCHOR_OF_LEVEL.items():
        anchor = anchor | ((F.col("level") == level) & (F.col("sensor") == sensor))
        companion = companion | ((F.col("level") == level) & F.col("sensor").isin(COMPANIONS_OF_LEVEL[level]))
    anchors = m.where(anchor).select("dir", "sol", "level").distinct()
    comps = m.where(companion)
    orphans = comps.join(anchors, ["dir", "sol", "level"], "left_anti")
    return orphans.select("path", "sol", "level", "sensor", "bytes")


def late_deliveries(product_files: DataFrame, days: float = 30.0) -> DataFrame:
    """Files delivered more than ``days`` after the first file of their folder."""
    m = discover_files(product_files)
    first = m.groupBy("dir").agg(F.min("modified_at").alias("_first"))
    j = m.join(first, "dir")
    late = (F.unix_micros(F.col("modified_at").cast("timestamp")) -
            F.unix_micros(F.col("_first").cast("timestamp"))) / (86400.0 * 1e6)
    out = j.select("path", "sol", "sensor", "version", "modified_at", late.alias("days_late"))
    return out.where(F.col("days_late") > days)
