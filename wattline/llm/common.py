"""Expressions and small helpers that several operators share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.session import run_dir

# A word is a run of characters other than blanks, tabs and line breaks.
WORD = r"[^ \x09-\x0D]+"
SPACE = r"[ \x09-\x0D]+"
FILE_ROWS = 500_000  # rows that one file of a stored table should hold at least
FILTER_BITS = 1 << 27  # of the bitmap that tells which rows a join may need, at most
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # where stored tables lie


def stored(df: DataFrame, job: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    This cuts the lineage, survives lost executors and tells the optimizer the
    table's true size, so that small sides of joins are broadcast by Spark's own
    threshold.  The shuffle files behind the table go once it is written.

    Give ``rows``, the most that the table can have, where it is known: a small table
    then gets about a file per core instead of one per shuffle partition, whose
    fixed costs would outweigh its rows.
    """
    spark = df.sparkSession
    if rows is not None:
        df = df.coalesce(max(spark.sparkContext.defaultParallelism, rows // FILE_ROWS))
    path = run_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` made in this run and that nothing reads any more."""
    for table in tables:
        if path := _folders.pop(table, None):
            folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def maybe_in(key: Column, wanted: DataFrame) -> Column:
    """Whether a 64-bit hash may be among those in the only column of ``wanted``.

    Never false for one that is, and rarely true for others: filter a large table with
    it before the exact join, so that only few rows are shuffled.  Every hash sets a bit
    of a bitmap, which is broadcast and takes ``FILTER_BITS`` bits at most.
    """
    size = 1 << min(FILTER_BITS.bit_length() - 1, max(15, (16 * wanted.count()).bit_length()))
    # Spark's bitmaps hold 32,768 numbers each, from 1 on.
    number = F.pmod(wanted[0], F.lit(size)) + 1
    parts = wanted.select(F.bitmap_bucket_number(number).alias("part"), F.bitmap_bit_position(number).alias("at")).groupBy("part").agg(
        F.bitmap_construct_agg("at").alias("bits")).toArrow()
    bits = np.zeros((size >> 15, 4096), np.uint8)
    for part, found in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        bits[part - 1] = np.frombuffer(found, np.uint8)
    shared = wanted.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.arrow_udf("boolean")
    def among(hashes: pa.Array) -> pa.Array:
        at = hashes.to_numpy(zero_copy_only=False) & (size - 1)
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return among(key)


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, from the CRC-32 of its id as text.

    A null id counts as the text ``null``.
    """
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("null"))), F.lit(folds))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans (start, rank, end) as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")
