"""Landed broker messages: the common message envelope.

Every sensor message, whether it came from the broker, a bridge or Kafka, is
handled as the envelope ``(topic, value, timestamp)``: the topic it was
published on, the payload text and the receive time.  Landed files are read
with this declared schema and never inferred, as a batch for history and
backfills or as a stream for live jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path``.

    A file stream source lists a folder or a glob; a glob of a single name lets
    one landed file be replayed as a stream as well as a folder of them.
    """
    path = path.rstrip("/")
    head, _, name = path.rpartition("/")
    if not name or any(ch in name for ch in "*?[{"):
        return path
    return f"{head}/{{{name}}}"


def read_messages(spark: SparkSession, path: str, streaming: bool = False,
                  fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed messages with the envelope schema.

    ``path`` is a folder, a glob or a single file.  As a stream the union of
    all micro-batches equals the batch read.
    """
    if not streaming:
        return spark.read.schema(ENVELOPE).format(fmt).load(path)
    reader = spark.readStream.schema(ENVELOPE).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_glob(path))
