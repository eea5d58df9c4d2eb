"""File tables written by batch and streaming jobs.

An *upsert table* keeps the latest row per key.  Each write (a streaming
micro-batch or a batch run) lands as its own Parquet partition
``batch_id=N``, written with dynamic partition overwrite, so replaying a batch
id replaces exactly that slice and leaves the table's content unchanged.
Reading the table back keeps, per key, the row of the largest batch id that
contains the key.  Streaming batch ids belong to one checkpoint: a stream
started with a new checkpoint needs a new table.  Batch runs such as backfills use
ids from ``BATCH_RUNS`` on, so they never replace a stream's slice, and their rows
win over the stream's, before and after a restart.  Every row carries the id it was
written under as its version.  :func:`compact` copies the latest rows, versions
included, to a new table of one slice, so later and replayed batches meet them as
they would have met the old slices.  Slice ids are read from folder names, never from
rows, so going on with a table costs the same however much it holds.

An *append table* (alerts, rejects) is written the same way, slice per batch,
and read back whole.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
VERSION = "version"
BATCH_RUNS = 1 << 40  # first slice id of batch runs


def write_slice(df: DataFrame, batch_id: int, path: str, parts: Sequence[str] = ()) -> None:
    """Write ``df`` as slice ``batch_id`` of the table at ``path``, replacing it.

    Readers that filter by the columns ``parts`` open only the files that match.
    """
    written = F.lit(int(batch_id)).cast("bigint")
    (df.withColumns({VERSION: written, BATCH: written})
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH, *parts)
       .parquet(path))


def all_slices(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows of all slices with their version and slice id.

    With the ``schema`` of the written rows, a table that is absent or has no slice
    yet is empty instead of an error.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if schema is None or err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], T.StructType([*schema.fields, *[T.StructField(c, T.LongType()) for c in (VERSION, BATCH)]]))


def slice_ids(spark: SparkSession, path: str) -> set[int]:
    """Ids of a table's slices, from one listing of its folder; none for an absent table."""
    hadoop, lang = spark._jvm.org.apache.hadoop.fs, spark._jvm.org.apache.commons.lang3
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return set()
    names = lang.ArrayUtils.toString(hadoop.FileUtil.stat2Paths(files.listStatus(folder)))  # one text instead of a call per folder
    return {int(i) for i in re.findall(rf"/{BATCH}=(-?\d+)(?=[,}}])", names)}


def next_batch_id(spark: SparkSession, path: str) -> int:
    """The slice id for a batch run: after those of all batch runs so far.

    A compacted slice is named after the last batch run in it, with a minus sign.
    """
    return max(BATCH_RUNS, max(map(abs, slice_ids(spark, path)), default=0) + 1)


def read_slice(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The rows of one slice; no other slice is listed or read."""
    return all_slices(spark, f"{path}/{BATCH}={batch_id}", schema).drop(VERSION, BATCH)


def read_slices(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows of all slices, without version and slice id."""
    return all_slices(spark, path, schema).drop(VERSION, BATCH)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str],
                schema: T.StructType | None = None) -> DataFrame:
    """The latest row per key of an upsert table, in the written column order."""
    return _latest(all_slices(spark, path, schema), keys).drop(VERSION)


def _latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cols = [c for c in df.columns if c != BATCH]
    rest = [c for c in cols if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), VERSION).alias("_row"))
    return latest.select(*keys, "_row.*").select(*cols)


def compact(spark: SparkSession, path: str, keys: Sequence[str], into: str,
            schema: T.StructType | None = None) -> None:
    """Write the latest row per key of the upsert table at ``path`` to a new table.

    ``into`` must not exist yet; it receives a single slice.  The old table stays as it
    is, so a failure midway loses nothing.  Compact while nothing writes to the table,
    then start its jobs with the new path and their old checkpoint.
    """
    latest = _latest(all_slices(spark, path, schema), keys)
    last_run = next_batch_id(spark, path) - 1
    latest.withColumn(BATCH, F.lit(-last_run).cast("bigint")).write.partitionBy(BATCH).parquet(into)


def upsert_batch(df: DataFrame, path: str) -> int:
    """Write a batch job's rows as the next slice of an upsert table; returns its id."""
    batch_id = next_batch_id(df.sparkSession, path)
    write_slice(df, batch_id, path)
    return batch_id
