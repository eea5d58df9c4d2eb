"""Tables of a telemetry data folder.

A data folder holds one Parquet table per name: ``sensor_registry``,
``sensor_messages``, ``kafka_records`` and the typed reading tables of the
sensor database (``meter_readings``, ``zone_readings``, ``climate_readings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))

