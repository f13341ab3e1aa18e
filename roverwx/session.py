"""Session helpers: building a session and finding the shared working folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be on shared
storage so it survives the loss of an executor.  ``work_dir`` never invents a
machine-local folder on a cluster: when the setting is missing it raises,
except in local mode, where everything runs on one machine anyway and a
scratch folder is used.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "roverwx", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins into broadcasts only when the measured side is
    small.  The UI is off: batch jobs do not need a web server.  The number of
    shuffle partitions stays Spark's own unless the caller gives one.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder, if one is configured.

    The setting itself counts: Spark adds a folder of its own to it in every
    application, and state kept there would be lost with the application.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or context.getConf().get(CHECKPOINT_KEY, None)
    if root and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root or context.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set.

    Only for local runs and tests; a cluster names its shared folder itself.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; in local mode (one machine) a scratch folder if unset."""
    root = checkpoint_root(spark)
    if root:
        return root
    if is_local(spark):
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="roverwx-"))
    raise RuntimeError(f"{CHECKPOINT_KEY} is not set; jobs that materialise data need a shared folder")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    root = require_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/roverwx/{name}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder where job ``name`` keeps what it has processed of ``source``; the same on every call."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/roverwx/{name}/state-{zlib.crc32(source.rstrip('/').encode()):08x}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
