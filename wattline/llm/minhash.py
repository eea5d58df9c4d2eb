"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every shingle of a text sends arrivals of a Poisson process, whose rate is the
shingle's weight, to random registers; a register remembers whose arrival came
first.  A shingle stops as soon as its next arrival would come later than every
register's first, so long texts need hardly more than one arrival a shingle.  Two
texts agree in a register with their probability Jaccard similarity.

Bands of registers bring candidates together, and the Jaccard similarity of the
shingle sets verifies them.  Texts are linked first to the leader with which they
share most bands, in rounds with other leaders while that links many.  Only texts
still outside their band's main class are then compared with each member.  Long sketches,
drawn once a text, rule pairs out before their texts are read.  A group of thousands of
copies thus costs a few comparisons a text instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import discard, let, maybe_in, stored, words
from wattline.llm.components import components

SHINGLE = 5
SIMILAR = 0.8
# Texts of similarity 0.8 share one of 28 bands of 5 registers with probability 0.99998.
BANDS, ROWS = 28, 5
WORTHWHILE = 0.1  # share of likely pairs that a round must link for another one
LEADERS = 8  # leaders of a band from the second round on, when few texts are left
# Two sketches of texts of similarity 0.8 differ in 205 of 2,048 bits on average, and
# in more than 270 for one pair in a million; at similarity 0.7 they differ in 307.
SKETCH_BITS, SKETCH_APART = 2048, 270
CHUNK = 2_000  # texts signed at a time


def shingles(text: Column) -> Column:
    """Hashes of a text's word shingles in order; a shorter text is one shingle."""
    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, SHINGLE, F.size(w)), lambda x, i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE - 1)], x))

    return let(words(text), lambda w: F.when(F.size(w) >= SHINGLE, windows(w))
               .when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixer (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(sets: list[np.ndarray], registers: int) -> np.ndarray:
    """ProbMinHash signatures of texts, given the shingle hashes of each.

    A shingle that occurs n times has weight 1 + ln n.  No text may be empty.
    """
    parts = [np.unique(s, return_counts=True) for s in sets]
    doc = np.repeat(np.arange(len(sets)), [len(p[0]) for p in parts])
    who = np.concatenate([p[0] for p in parts]).astype(np.uint64)
    rate = 1 + np.log(np.concatenate([p[1] for p in parts]))
    time = np.zeros(len(who))
    first = np.full(len(sets) * registers, np.inf)
    owner = np.zeros(len(sets) * registers, np.uint64)
    turn = 0
    while len(who):
        draw = mixed(who + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        time -= np.log(((draw >> np.uint64(11)) + 0.5) / 2.0**53) / rate
        slot = doc * registers + (mixed(draw) % np.uint64(registers)).astype(np.int64)
        early = time < first[slot]
        at, t, own = slot[early], time[early], who[early]
        np.minimum.at(first, at, t)
        won = first[at] == t
        owner[at[won]] = own[won]
        turn += 1
        if turn < 8 or turn % 16 == 0:
            live = time < first.reshape(-1, registers).max(axis=1)[doc]
            doc, who, rate, time = doc[live], who[live], rate[live], time[live]
    return owner.reshape(-1, registers)


def band_keys(signs: np.ndarray) -> np.ndarray:
    """One hash per band of a signature."""
    split = signs.reshape(len(signs), BANDS, ROWS)
    keys = np.broadcast_to(mixed(np.arange(1, BANDS + 1, dtype=np.uint64)), split.shape[:2]).copy()
    for r in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + split[:, :, r])
    return keys.view(np.int64)


def all_bands(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The bands of texts, given the shingle hashes of each.

    Bands over the distinct shingles bring together what verification accepts, however
    often a copy repeats its lines.  A text with repeated shingles also has the bands
    of its weighted ones; without repeats both are the same.
    """
    distinct = [np.unique(s) for s in sets]
    keys = list(band_keys(signatures(distinct, BANDS * ROWS)))
    again = [i for i, s in enumerate(sets) if len(distinct[i]) < len(s)]
    if again:
        for i, k in zip(again, band_keys(signatures([sets[i] for i in again], BANDS * ROWS)), strict=True):
            keys[i] = np.union1d(keys[i], k)
    return keys


def sketches(signs: np.ndarray) -> np.ndarray:
    """One bit of every register, packed into 64-bit integers.

    The bit depends on the register too: a short text has few shingles, and each of
    them owns many registers.
    """
    salt = mixed(np.arange(1, signs.shape[1] + 1, dtype=np.uint64))
    return np.packbits((mixed(signs ^ salt) & np.uint64(1)).astype(bool), axis=1).view(np.int64)


def summarised(summary: Callable) -> Callable:
    """A mapInArrow function that turns the column ``shingles`` into ``summary`` of
    the texts' shingle hashes, or null for a text without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                column = part.column("shingles")
                flat, ends = column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()
                filled = np.flatnonzero(np.diff(ends))
                out = [None] * part.num_rows
                if len(filled):
                    sets = [flat[ends[i]:ends[i + 1]] for i in filled]
                    for i, x in zip(filled, summary(sets), strict=True):
                        out[i] = x
                rest = [n for n in part.schema.names if n != "shingles"]
                yield pa.RecordBatch.from_arrays([*map(part.column, rest), pa.array(out, pa.list_(pa.int64()))], [*rest, "summary"])

    return run


def node(text: Column) -> Column:
    """The 64-bit hash that stands for a text; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shingle_sets(keyed: DataFrame, needed: DataFrame) -> DataFrame:
    """The distinct shingles of every needed text: columns node and shingles.

    ``needed`` names one document (node, doc_id) of each text, so that copies stay where
    they are.  Grouping and join both go by node: a text is shuffled once.
    """
    wanted = maybe_in(F.xxhash64("node", F.col("doc_id").cast("long")), needed.select(F.xxhash64("node", "doc_id")))
    texts = keyed.filter(wanted).select("node", "text").dropDuplicates(["node"]).join(needed, "node", "left_semi")
    return texts.select("node", F.array_distinct(shingles(F.col("text"))).alias("shingles"))


def verified(pairs: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """The pairs (a, b) of text nodes whose shingle sets are similar enough.

    Many texts may be near one leader, so of the second sets only those in a pair are shuffled.
    """
    a, b = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    both = pairs.join(a, "a").join(b.join(pairs, "b", "left_semi"), "b")
    close = let(F.size(F.array_intersect("set_a", "set_b")),
                lambda common: common >= similar * (F.size("set_a") + F.size("set_b") - common))
    return stored(both.filter(close).select("a", "b"), "near-links")


def undecided(shared: DataFrame, links: DataFrame, most: int) -> DataFrame:
    """Members of bands that hold several classes under the links found so far, at most ``most``."""
    roots = stored(components(links), "near-classes", 2 * links.count())
    members = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    bands = members.groupBy("band").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
    left = stored(members.join(bands.filter("lo != hi").select("band"), "band", "left_semi"), "near-members", most)
    discard(roots)
    return left


def drawn(sets: DataFrame) -> DataFrame:
    """The sketch of every text over its distinct shingles: columns node and summary."""
    return sets.mapInArrow(summarised(lambda s: sketches(signatures(s, SKETCH_BITS))), "node long, summary array<long>")


def apart(a: str, b: str) -> Column:
    """In how many bits two sketches differ.

    Written out word by word, the generated code would be too long for the JVM to compile.
    """
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + bits)


def likely(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches are not clearly different."""
    a, b = (sketched.select(F.col("node").alias(c), F.col("summary").alias(f"bits_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").filter(apart("bits_a", "bits_b") <= SKETCH_APART).select("a", "b")


def most_frequent(values: Column) -> Column:
    """The value that an array holds most often, the largest of equals."""
    def counted(found: Column, x: Column) -> Column:
        n = F.when(found["last"] == x, found["n"] + 1).otherwise(1)
        best = F.greatest(found["best"], F.struct(n.alias("n"), x.alias("value")))
        return F.struct(x.alias("last"), n.alias("n"), best.alias("best"))

    none = F.lit(None).cast("long")
    start = F.struct(none.alias("last"), F.lit(0).alias("n"), F.struct(F.lit(0).alias("n"), none.alias("value")).alias("best"))
    return F.aggregate(F.array_sort(values), start, counted, lambda found: found["best"]["value"])


def nearest_leaders(members: DataFrame, turn: int) -> DataFrame:
    """For each text the leader outside its class that it shares most bands with.

    A band's leaders are the members that hashes, salted by the turn, put first: one in
    the first turn, several later, so that a text finds one that is near.  They reach
    each member of the band as one list.
    """
    salts = range(turn * LEADERS, (turn + 1) * LEADERS) if turn else range(1)
    first = [F.min(F.struct(F.xxhash64("node", F.lit(i)).alias("order"), "node", "root")).alias(f"lead{i}") for i in salts]
    leads = F.array_distinct(F.array(*[F.struct(f"lead{i}.node", f"lead{i}.root") for i in salts])).alias("leads")
    met = members.join(members.groupBy("band").agg(*first).select("band", leads), "band")
    others = F.transform(F.filter("leads", lambda x: x["root"] != F.col("root")), lambda x: x["node"])
    met = met.groupBy(F.col("node").alias("a")).agg(F.flatten(F.collect_list(others)).alias("met"))
    return met.filter(F.size("met") > 0).select("a", most_frequent(F.col("met")).alias("b"))


def remaining_pairs(members: DataFrame, sketched: DataFrame, most: int) -> DataFrame:
    """Pairs (a, b) of a text outside its band's main class and any other of its at most
    ``most`` members of another class, unless their sketches are clearly different.

    A pair comes from the first band that it shares only.
    """
    main = members.groupBy("band", "root").count().groupBy("band").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    bands = members.groupBy("node").agg(F.sort_array(F.collect_set("band")).alias("bands"))
    members = stored(members.join(bands.join(sketched, "node"), "node"), "near-sketched", most)
    outside = members.join(stored(main, "near-main", most), "band").filter("root != main")
    a, b = outside.alias("a"), members.alias("b")
    near = (F.col("a.root") != F.col("b.root")) & (apart("a.summary", "b.summary") <= SKETCH_APART)
    first = F.array_min(F.array_intersect("a.bands", "b.bands")) == F.col("a.band")
    pairs = a.join(b, (F.col("a.band") == F.col("b.band")) & near & first)
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The near-duplicate class of every document.

    Returns doc_id, component_id (smallest doc_id of the class), kept (whether the
    document is that one) and node, a hash of the text.  Documents with the same
    text are one class, empty and null texts among themselves; repeated rows share
    the verdict.  Classes are closed under links: two texts may be joined through
    a third.
    """
    keyed = docs.select("doc_id", "text", node(F.col("text")).alias("node"))
    signed = stored(
        keyed.select(F.col("doc_id").cast("long"), "node", shingles(F.col("text")).alias("shingles"))
        .mapInArrow(summarised(all_bands), "doc_id long, node long, summary array<long>")
        .withColumnRenamed("summary", "bands"), "near-signed")
    count = signed.count()
    most = 2 * BANDS * count  # band members
    members = signed.select("node", F.explode("bands").alias("band"))
    ends = members.groupBy("band").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
    ends = stored(ends.filter("lo != hi").select("band"), "near-ends", most)
    shared = stored(members.filter(maybe_in(F.col("band"), ends)).join(ends, "band").distinct(), "near-shared", most)
    nodes = stored(shared.select("node").distinct(), "near-nodes", count)
    needed = stored(
        signed.join(nodes, "node", "left_semi")
        .groupBy("node").agg(F.min("doc_id").alias("doc_id")), "near-needed", count)
    sets = stored(shingle_sets(keyed, needed), "near-sets")
    sketched = stored(drawn(sets), "near-sketches")
    links, members = None, shared.withColumn("root", F.col("node"))
    turn, again = 0, True
    while again:
        tried = stored(nearest_leaders(members, turn), "near-tried", count)
        near = stored(likely(tried, sketched), "near-likely", count)
        new = verified(near, sets, similar)
        again = new.count() > WORTHWHILE * near.count()
        links, turn = links.union(new) if links else new, turn + 1
        before, members = members, undecided(shared, links, most)
        discard(before, tried)
    links = links.union(verified(stored(remaining_pairs(members, sketched, most), "near-likely"), sets, similar))

    rooted = signed.select("doc_id", "node").join(stored(components(links), "near-classes", 2 * links.count()), "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    smallest = stored(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "near-smallest", count)
    return rooted.join(smallest, "root").select(
        "doc_id", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "node")


def one_of_each(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Documents without their near duplicates: one row of each class stays.

    It is the row with the smallest doc_id; among rows that repeat an id, any one
    with the class's first text.
    """
    found = near_duplicates(docs, similar).filter("kept").groupBy("component_id").agg(
        F.min("node").alias("keep_node"), F.count("*").alias("n"))
    found = stored(found, "near-kept", docs.count()).withColumnRenamed("component_id", "keep_id")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), node(F.col("text")).alias("node"))
    kept = rows.join(found, F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("node") == F.col("keep_node")))
    single = kept.filter("n = 1").select("row.*")
    return single.union(kept.filter("n > 1").dropDuplicates(["doc_id"]).select("row.*"))
