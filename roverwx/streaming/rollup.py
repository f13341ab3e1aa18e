"""Keyed running aggregates kept current by Structured Streaming.

``run_rollup`` maintains per-key sums and counts with Spark's streaming
aggregation, whose state lives in the query's checkpoint.  Every micro-batch
replaces the one result table ``<state>/result``.  A batch that fails is
replayed from the checkpoint and writes the table again, so a stop and restart
neither loses nor counts twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def run_rollup(stream: DataFrame, keys: list[Column], aggs: list[Column], state_dir: str) -> DataFrame:
    """Processes all input that is available now and returns the current value of every key."""
    rollup = stream.groupBy(*keys).agg(*aggs)
    result = f"{state_dir.rstrip('/')}/result"

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    rollup.writeStream.outputMode("complete").foreachBatch(replace).option(
        "checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    try:
        return stream.sparkSession.read.schema(rollup.schema).parquet(result)
    except AnalysisException:  # no row has arrived yet
        return stream.sparkSession.createDataFrame([], rollup.schema)


def state_of_files(table: DataFrame, state_dir: str) -> str:
    """The folder for the running state over the files behind ``table``, below ``state_dir``.

    Files may be added; where one that was counted is gone or was written anew,
    a new state starts, so that no row counts twice.
    """
    spark, known_at = table.sparkSession, f"{state_dir.rstrip('/')}/files"
    names = ["file_path", "file_size", "file_modification_time"]
    files = table.select(*[f"_metadata.{n}" for n in names]).distinct()
    try:
        known = spark.read.parquet(known_at)
        run = known.agg(F.max("run")).first()[0] or 0
    except AnalysisException:  # nothing has been counted yet
        known, run = spark.createDataFrame([], files.schema).withColumn("run", F.lit(0)), 0
    counted = known.where(F.col("run") == run)
    if not counted.join(files, names, "left_anti").isEmpty():
        run, counted = run + 1, known.limit(0)
    files.join(counted, names, "left_anti").withColumn("run", F.lit(run)).write.mode("append").parquet(known_at)
    return f"{state_dir.rstrip('/')}/run-{run}"


def file_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table of ``folder``, one file or a folder of part files, read as a stream of its files."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A streaming source takes a single file only as the match of a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")
