"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Within it, a document's expected number
of copies is in proportion to its preference and at most the allowed number, at the
rate that meets the target.  Whole copies are certain, and the fraction left over is an
inclusion probability.  Documents are then ranked by their random odds divided
by their inclusion odds, and each source takes extra copies in that order until
its target is met: a fixed-size sample with unequal probabilities.

The cut in each source's order is found from a histogram of the ranking key, a second
histogram inside one of its bins and an exact look into a single bin of that, so a
source holding most of the rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.common import WORD, let, stored, words

BITS = 12  # bits of the ranking key that each histogram tells apart
# Preferences count in these steps, from one step to LEVELS steps.
STEP, LEVELS = 1 / 16, 256


def variety(text: Column) -> Column:
    """How many different words a text has for its length: about 2 in ordinary prose,
    less where it repeats itself; between 0.5 and 3.

    Vocabulary grows more slowly than a text, so the count is set against the length
    to the power of 3/4, and long texts aren't put at a disadvantage.
    """
    share = let(words(text), lambda w: F.size(F.array_distinct(w)) / F.pow(F.greatest(F.size(w), F.lit(1)), F.lit(0.75)))
    return F.least(F.greatest(share, F.lit(0.5)), F.lit(3.0))


def measured(docs: DataFrame, preference: Column | None = None, seed: int = 17) -> DataFrame:
    """Each document's row with its source, size in words and random draw.

    The draw depends on the id and the text only, so reruns agree and repeated
    rows share their fate.  A null text has size 0.  The input row travels in the
    struct ``row``, so no input column can clash with the new ones.
    ``preference`` weighs documents against others of their source, by default the
    :func:`variety` of their words.
    """
    level = F.round((preference if preference is not None else variety(F.col("text"))).cast("double") / STEP)
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    return docs.select(
        F.struct("*").alias("row"),
        F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (F.least(F.greatest(F.coalesce(level, F.lit(1.0)), F.lit(1.0)), F.lit(float(LEVELS))) * STEP).alias("preference"),
        draw.alias("tie"),
        ((F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)).alias("draw"),
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of each source, from rows of (source, source_size).

    Sources in code-point order, null last, have the given weights in turn.  They
    split ``share`` times all words by weight; a target never exceeds ``most``
    times its source's size, and the excess goes to the others by weight.  The
    water level ``level`` at which this comes out even follows from running sums
    over the sources sorted by the level at which each is full.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, 0)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("weight", listed[((F.row_number().over(order) - 1) % len(weights)).cast("int")])
        .withColumn("room", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("room") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * float(share))
        .withColumn("poured", F.sum("room").over(filling)
                    + F.col("full_at") * (F.sum("weight").over(everything) - F.sum("weight").over(filling)))
        .withColumn("full", F.col("poured") <= F.col("total"))
        .withColumn("level", (F.col("total") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(everything))
                    / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
        .select("source", "source_size",
                F.when(F.col("full"), F.col("room")).otherwise(F.least("room", F.col("level") * F.col("weight"))).alias("target"))
    )


def with_rates(groups: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Add each source's ``rate``: the expected copies of a document of preference 1.

    ``groups`` has the words of each source and preference (source, preference, words).
    Preferred documents reach ``most`` copies first; running sums from the highest
    preference down tell how far that goes before the target is met.
    """
    t = targets.withColumnRenamed("source", "of_source")
    source = Window.partitionBy("source")
    down = source.orderBy(F.desc("preference")).rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.col("words") * F.col("preference")
    return (
        groups.join(t, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("poured", most * F.sum("words").over(down)
                    + most / F.col("preference") * (F.sum(wanted).over(source) - F.sum(wanted).over(down)))
        .withColumn("full", F.col("poured") <= F.col("target") * (1 + 1e-12))
        .groupBy("source", "source_size", "target")
        .agg(F.sum(F.when(F.col("full"), F.col("words") * most).otherwise(0)).alias("certain"),
             F.sum(F.when(~F.col("full"), wanted)).alias("open"))
        .select("source", "source_size", "target",
                F.when(F.col("target") <= 0, 0.0).when(F.col("open") > 0, (F.col("target") - F.col("certain")) / F.col("open"))
                .otherwise(most / STEP).alias("rate"))
    )


def ranked(docs: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Join documents to their source's target: certain copies and ranking key.

    ``rank`` is the random odds over the inclusion odds, squeezed into 0 to 1; a
    document that may not be copied again has none.  ``bin`` holds its first bits.
    """
    t = targets.withColumnRenamed("source", "of_source")
    chance = F.greatest(F.col("expected") - F.col("whole"), F.lit(1e-12))
    odds = F.col("draw") / (1 - F.col("draw")) / (chance / (1 - F.least(chance, F.lit(1 - 1e-12))))
    return (
        docs.join(t, F.col("source").eqNullSafe(F.col("of_source")))
        .drop("of_source")
        .withColumn("expected", F.least(F.col("rate") * F.col("preference"), F.lit(float(most))))
        .withColumn("whole", F.floor(F.col("expected") + 1e-9))  # rounding doesn't turn a certain copy into a likely one
        .withColumn("rank", F.when(F.col("whole") < most, odds / (1 + odds)))
        .withColumn("bin", F.floor(F.col("rank") * (1 << 2 * BITS)))
    )


def cut(bins: DataFrame) -> DataFrame:
    """The bin of each source in which its words reach ``need``, and the words before it.

    ``bins`` has the columns source, bin, words, need and start, the words before its
    first bin.
    """
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    return (
        bins.withColumn("before", F.col("start") + F.sum("words").over(upto) - F.col("words"))
        .filter(F.col("before") < F.col("need"))
        .groupBy("source")
        .agg(F.max(F.struct("bin", "before", "need")).alias("cut"))
        .select(F.col("source").alias("of_source"), F.col("cut.bin").alias("cut_bin"), F.col("cut.before").alias("start"), F.col("cut.need").alias("need"))
    )


def plan(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """Per source: its size, target and rate, and the cut in its ranking order.

    ``sizes`` holds the columns source, size, preference, tie and draw of
    :func:`measured`.  The result has one row per source.
    """
    groups = stored(sizes.groupBy("source", "preference").agg(F.sum("size").alias("words")), "mix-groups")
    per_source = groups.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = stored(with_rates(groups, source_targets(per_source, weights, share, most), most), "mix-targets")
    rows = ranked(sizes, targets, most)
    same = F.col("source").eqNullSafe(F.col("of_source"))
    coarse = F.shiftright("bin", BITS)
    bins = rows.groupBy("source", "target", coarse.alias("bin")).agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"))
    need = F.col("target") - F.sum("certain").over(Window.partitionBy("source"))
    first = stored(cut(bins.withColumn("need", need).withColumn("start", F.lit(0)).filter("bin is not null")), "mix-bins")
    inside = rows.join(first, same & (coarse == F.col("cut_bin"))).groupBy("source", "bin", "start", "need").agg(F.sum("size").alias("words"))
    second = stored(cut(inside), "mix-inner-bins")
    order = Window.partitionBy("source").orderBy("rank", "tie")
    last = (
        rows.join(second, same & (F.col("bin") == F.col("cut_bin")))
        .withColumn("reached", F.col("start") + F.sum("size").over(order))
        .filter(F.col("reached") - F.col("size") / 2 <= F.col("need"))
        .groupBy(F.col("source").alias("last_source"))
        .agg(F.max(F.struct("rank", "tie")).alias("last"))
    )
    return stored(
        targets.join(second.select("of_source", "cut_bin"), same, "left")
        .join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
        .drop("of_source", "last_source"),
        "mix-cuts",
    )


def with_copies(docs: DataFrame, cuts: DataFrame, most: int = 2) -> DataFrame:
    """Add ``copies``, the number of times the mix takes each document."""
    extra = (F.col("bin") < F.col("cut_bin")) | (
        (F.col("bin") == F.col("cut_bin")) & (F.struct("rank", "tie") <= F.col("last")))
    return ranked(docs, cuts, most).withColumn(
        "copies", (F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")).cast("int"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
        preference: Column | None = None) -> DataFrame:
    """The mixed corpus: every document repeated as often as the mix takes it.

    Returns the input's columns.  An empty table gives an empty mix; documents
    without words never leave a source short and are taken like any other.
    """
    rows = measured(docs, preference)
    cuts = plan(stored(rows.drop("row"), "mix-sizes"), weights, share, most)
    taken = with_copies(rows, cuts, most).filter("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
