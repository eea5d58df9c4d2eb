"""The published sensor registry.

The registry is published as one JSON document: an array with one object per
entry (``sensor_id, location, channel, mac_id``).  A later entry for the same
sensor supersedes an earlier one, so the array position is kept as ``pos``.
The document is one value by nature (it lists the fleet, not its data), so it
is read whole; its entries are then exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY_SCHEMA = "array<struct<sensor_id:string,location:string,channel:int,mac_id:string>>"


def read_registry_document(spark: SparkSession, path: str) -> DataFrame:
    """One row per array element: pos, sensor_id, location, channel, mac_id.

    Fails when the document is not a JSON array.
    """
    doc = spark.read.text(path, wholetext=True)
    parsed = doc.select(F.from_json("value", ENTRY_SCHEMA).alias("entries"),
                        F.json_array_length("value").alias("length"))
    checked = parsed.select(
        F.when(F.col("length").isNotNull() & F.col("entries").isNotNull(), F.col("entries"))
        .otherwise(F.raise_error(F.lit("sensor registry document is not a JSON array")))
        .alias("entries")
    )
    return checked.select(F.posexplode("entries").alias("pos", "e")).select(
        F.col("pos").cast("bigint").alias("pos"),
        "e.sensor_id", "e.location", "e.channel", "e.mac_id",
    )
