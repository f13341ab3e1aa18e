"""Reading the stored tables of a telemetry folder.

A folder holds one Parquet table per name: the archive listing
(``product_files``), the parsed raw product rows (``der_*``, ``cal_*``), the
consolidated tables (``derived_env``, ``calibrated_env``) and the season
calendar.  Reads are lazy, so the column pruning and predicates of each job
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_DERIVED = {
    "ANCILLARY": "der_ancillary",
    "PS": "der_ps",
    "RHS": "der_rhs",
    "TIRS": "der_tirs",
    "WS": "der_ws",
}
RAW_CALIBRATED = {"ATS": "cal_ats", "RDS": "cal_rds"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def derived_env(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "derived_env")


def calibrated_env(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "calibrated_env")


def season_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "season_calendar")


def product_files(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "product_files")


def raw_products(spark: SparkSession, folder: str, level: str) -> dict[str, DataFrame]:
    """Raw parsed rows of each product of one processing level, keyed by sensor."""
    names = RAW_DERIVED if level == "DER" else RAW_CALIBRATED
    return {sensor: load(spark, folder, name) for sensor, name in names.items()}
