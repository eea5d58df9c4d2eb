"""Removal of lines that many documents share, such as banners and footers.

Every line gets a key: the line without blanks at its ends, A-Z lowered.  Keys are
exploded as 128-bit hashes with the line's position, and their documents counted.  A
shared line stays in one document only, the one with the largest id; the others are put
together again from the positions that stay.

Rare keys, nearly all of them, leave after one aggregation with map-side partial counts.
Only lines that pass it are matched with documents, and whole texts move only where the
positions to drop are too many to broadcast.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import let, stored

LEAST_DOCS = 3
LEAST_CHARS = 20
BLANKS = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z lowered; other letters stay."""
    bare = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(line) == F.char_length(line)  # lower() touches A-Z alone and is faster
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def hashed_lines(text: Column, least_chars: int) -> Column:
    """For each line two hashes of its key, null where the key is too short."""
    def hashes(key: Column) -> Column:
        return F.when(F.char_length(key) >= least_chars, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))

    return F.transform(F.transform(F.split(text, "\n"), line_key), hashes)


def without_shared_lines(docs: DataFrame, least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Drop lines whose key has ``least_chars`` characters and occurs in ``least_docs`` documents.

    Returns doc_id, text (the lines that stay), n_lines (before dropping) and n_dropped.
    The document with the largest id that holds a key keeps all its lines with it.  A
    null or empty text is one empty line, which is never dropped.  Rows that share a
    doc_id are one document, whether their texts agree or not, and each gets its result;
    rows without a doc_id are together one document, smaller than all others.
    """
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    lines = whole.select("doc_id", "version", F.posexplode(hashed_lines(F.col("text"), least_chars)).alias("at", "key"))
    lines = lines.filter("key is not null").select("doc_id", "version", "at", "key.a", "key.b")
    often = stored(lines.groupBy("a", "b").count().filter(F.col("count") >= least_docs).select("a", "b"), "lines-often")
    found = stored(lines.join(often, ["a", "b"]), "lines-found")
    documents = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))
    shared = found.groupBy("a", "b").agg(documents.alias("documents"), F.max("doc_id").alias("last_id"))
    shared = stored(shared.filter(F.col("documents") >= least_docs).select("a", "b", "last_id"), "lines-shared")
    dropped = found.join(shared, ["a", "b"]).filter(~F.col("doc_id").eqNullSafe(F.col("last_id")))
    dropped = stored(
        dropped.groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version")).agg(F.collect_set("at").alias("gone")), "lines-dropped")

    def rest(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    joined = whole.join(dropped, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    breaks = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit("")))
    return joined.select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), rest)).alias("text"),
        (breaks + 1).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
