"""Readers for the inputs: broker records and the landings of vehicles, drivers and retirements.

``data_dir`` is a folder holding ``telemetry_messages``, ``vehicle_landing``,
``driver_landing`` and ``retirement_landing`` as Parquet.  Readers only declare the scan; column
pruning and filter pushdown happen when a job selects from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgate.session import use_utc

MESSAGES = "telemetry_messages"
VEHICLE_LANDING = "vehicle_landing"
DRIVER_LANDING = "driver_landing"
RETIREMENT_LANDING = "retirement_landing"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_input(spark, data_dir, MESSAGES)


def vehicle_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, VEHICLE_LANDING)


def driver_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, DRIVER_LANDING)


def retirement_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, RETIREMENT_LANDING)
