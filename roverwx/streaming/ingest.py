"""Streaming ingest: keep a consolidated table current while product files arrive.

The stream carries rows of the archive's file listing.  Every micro-batch:

1. records its files under ``<state>/arrived/batch_id=<n>``;
2. finds the folders those files belong to and recomputes each such folder
   from every file of it that has arrived so far (consolidation and typing,
   as in the batch jobs), because a late file can change which companion a
   sol uses or bring an anchor after its companions; a file that arrived
   again counts as it arrived last;
3. writes the folder's new rows and rejects under ``batch_id=<n>``, and last
   a marker listing the folders it replaced.

The current table is, for each folder, the rows of the newest batch whose
marker exists.  A replayed batch overwrites its own folders, and a batch
that failed before its marker is ignored until Spark replays it, so a stop
and restart neither loses nor repeats rows.  Spark's checkpoint records which
listing files have been consumed.

Raw rows come from a reader given the touched folders' files: either the
stored raw tables (``stored_rows``), or the archive's CSV files themselves
(``archive_rows``), which reads only those files, so a batch costs the size
of its folders rather than the archive.  ``archive_listing_stream`` turns a
growing archive tree into the listing stream.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Union

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roverwx.plans import consolidate as cons
from roverwx.plans import optimize as opt
from roverwx.session import stored
from roverwx.sources import archive_csv

LISTING_COLUMNS = ["file_id", "path", "dir", "file_name", "bytes", "modified_at", "header"]
FILE_STATE = ["path", "bytes", "modified_at", "header"]  # a file with other values here was delivered anew

RawReader = Callable[[DataFrame], dict]


def stored_rows(raw: dict[str, DataFrame]) -> RawReader:
    """Raw rows of the given files from stored raw tables keyed by sensor.

    The span of the files' paths reaches the Parquet scan, which skips what lies outside.
    """
    def read(files: DataFrame) -> dict[str, DataFrame]:
        first, last = files.agg(F.min("path"), F.max("path")).first()
        span = F.col("path").between(first, last)
        return {sensor: df.where(span).join(files.select("path"), "path", "left_semi") for sensor, df in raw.items()}
    return read


def deliveries(listing: DataFrame, landing: str, parts: int = 3) -> DataFrame:
    """The file listing as a stream in ``modified_at`` order.

    Files that ``landing`` does not hold yet, or holds with another size, time
    or header, are added to it in ``parts`` deliveries, oldest first, and the
    stream takes one delivery file at a time.
    """
    spark = listing.sparkSession
    try:
        landed = spark.read.parquet(landing).select(*[F.col(c).alias(f"landed_{c}") for c in FILE_STATE])
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"landed_{c}")) for c in FILE_STATE])
        waiting = listing.join(landed, same, "left_anti")
    except AnalysisException:  # nothing has landed yet
        waiting = listing
    age = F.unix_seconds(F.col("modified_at").cast("timestamp"))
    cuts = waiting.agg(F.percentile_approx(age, [i / parts for i in range(1, parts)])).first()[0] or []
    number = sum((F.when(age > cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    for part in range(len(set(cuts)) + 1):
        waiting.where(number == part).select(*LISTING_COLUMNS).write.mode("append").parquet(landing)
    return spark.readStream.schema(listing.select(*LISTING_COLUMNS).schema).option("maxFilesPerTrigger", 1).parquet(landing)


def archive_rows(spark: SparkSession, root: str, level: str) -> RawReader:
    """Raw rows of the given files read from their CSV files under ``root``."""
    sensors = [s for s, lv in archive_csv.PRODUCT_LEVEL.items() if lv == level]

    def read(files: DataFrame) -> dict[str, DataFrame]:
        folders = [r[0] for r in files.select("dir").distinct().collect()]
        return {s: archive_csv.read_product_rows(spark, root, files, s, folders=folders) for s in sensors}
    return read


def archive_listing_stream(spark: SparkSession, root: str, name_glob: str = "*.CSV",
                           max_files: int | None = None) -> DataFrame:
    """Arriving files of an archive tree as a listing stream (headers filled per batch).

    File content is not read here: only path, size and time are selected.
    ``file_id`` is a 64-bit hash of the relative path.  Streaming file scans
    skip zero-length files, so an empty product file never arrives and
    cannot displace an older version of the same product.
    """
    reader = (spark.readStream.format("binaryFile")
              .schema("path string, modificationTime timestamp, length long, content binary")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(root)
    rel = archive_csv.relative_path(F.col("path"), root)
    return files.select(
        F.xxhash64(rel).alias("file_id"), rel.alias("path"),
        F.regexp_extract(rel, r"^(.*)/[^/]*$", 1).alias("dir"), F.regexp_extract(rel, r"[^/]*$", 0).alias("file_name"),
        F.col("length").alias("bytes"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.lit(None).cast("string").alias("header"))


class FolderIngest:
    """Folder-level recomputation for one processing level (``DER`` or ``CAL``)."""

    def __init__(self, spark: SparkSession, raw: Union[dict, RawReader], state_dir: str, level: str,
                 archive_root: str | None = None):
        """``raw``: stored raw tables by sensor, or a reader of the touched files' rows.

        With ``archive_root`` the listing rows carry no header yet; each
        batch reads the first line of its own files before recording them.
        """
        self.spark = spark
        self.read_raw: RawReader = stored_rows(raw) if isinstance(raw, dict) else raw
        self.archive_root = archive_root
        self.state = state_dir.rstrip("/")
        self.level = level
        self.consolidate: Callable = cons.consolidate_derived if level == "DER" else cons.consolidate_calibrated
        self.clean: Callable = opt.clean_derived if level == "DER" else opt.clean_calibrated
        self.columns = opt.DERIVED_TABLE_COLUMNS if level == "DER" else opt.CALIBRATED_TABLE_COLUMNS

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LISTING_COLUMNS)
        if self.archive_root is not None:
            batch = archive_csv.add_headers(self.spark, self.archive_root, batch)
        landed = f"{self.state}/arrived/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(landed)
        batch = self.spark.read.parquet(landed)
        if not batch.isEmpty():
            arrived = self.spark.read.parquet(f"{self.state}/arrived").where(F.col("batch_id") <= batch_id)
            dirs = batch.select("dir").distinct()
            touched = arrived.join(dirs, "dir", "left_semi")
            last = touched.groupBy("path").agg(F.max("batch_id").alias("batch_id"))
            files = stored(touched.join(last, ["path", "batch_id"], "left_semi").drop("batch_id"), "touched-files")
            result = self.consolidate(files, self.read_raw(files))
            rows = self.clean(result.rows, keep=["dir"])
            rows.write.mode("overwrite").parquet(f"{self.state}/table/batch_id={batch_id}")
            rejects = result.rejects.join(files.select("path", "dir"), "path")
            rejects.write.mode("overwrite").parquet(f"{self.state}/rejects/batch_id={batch_id}")
            dirs.write.mode("overwrite").parquet(f"{self.state}/versions/batch_id={batch_id}")

    def _current(self, name: str) -> DataFrame:
        versions = self.spark.read.parquet(f"{self.state}/versions")
        newest = versions.groupBy("dir").agg(F.max("batch_id").alias("batch_id"))
        data = self.spark.read.parquet(f"{self.state}/{name}")
        return data.join(newest, ["dir", "batch_id"], "left_semi")

    def table(self) -> DataFrame:
        """The current consolidated, typed table."""
        return self._current("table").select(*self.columns)

    def rejects(self) -> DataFrame:
        """The current rejected files of every folder."""
        return self._current("rejects").select(*cons.REJECT_COLUMNS)


def run_ingest(listing_stream: DataFrame, ingest: FolderIngest, available_now: bool = True) -> None:
    """Runs the ingest over the listing stream until all available files are processed."""
    writer = (listing_stream.writeStream.foreachBatch(ingest.process)
              .option("checkpointLocation", f"{ingest.state}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    writer.start().awaitTermination()
