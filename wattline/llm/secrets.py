"""Secret scans: known formats, and candidate strings of high entropy.

Known formats are found by pattern.  Any other long run of key-like characters
is a candidate: a window slides along it, character counts are updated by the
character that enters and the one that leaves, and the run is a secret when the
Shannon entropy of some window reaches the limit of its character class, unless
the allow list knows it as harmless.  Everything is built-in SQL functions within
the row, so nothing is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import let

# Kinds of span in the order that breaks ties.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"


class CharClass(NamedTuple):
    """Characters that keys of one encoding use, and the entropy that marks a key."""

    pattern: str
    alphabet: str
    limit: float


WINDOW = 24
RUN = 256  # matches whose places are summed at a time
CLASSES = (
    CharClass(r"^[0-9A-Fa-f]+$", "0123456789abcdef", 2.9),
    CharClass(r"^[A-Z2-7=]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567=", 3.7),
    CharClass(r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.8),
)
# Candidates that are no secrets: without a digit or without a letter, UUIDs,
# and dated or counted names.
ALLOWED = (
    r"^[^0-9]*$|^[^A-Za-z]*$"
    r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|^([A-Za-z][A-Za-z_/=+-]*|[_/=+-]*)[0-9]{1,8}$"
)
# Runs of the alphabet and placeholders excuse the part of a candidate in which they stand.
HARMLESS = r"[A-Za-z0-9]{0,40}(?i:abcdefgh|0123456789|123456789|example|placeholder|xxxxxx)[A-Za-z0-9]{0,40}"
# Random keys mix letters and digits within a part; the words and numbers between the
# separators of web addresses and file paths don't.
MIXED = r"[A-Za-z][0-9]+[A-Za-z]|[0-9][A-Za-z]+[0-9]"


def located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, end, found), code points.

    Offsets come from the lengths of the pieces between the matches.  They are summed
    in runs of ``RUN`` matches, then over the runs: arrays that grow by one are copied
    at each step, which a text with very many matches can't afford in one go.
    """
    span = "struct<start:int,end:int,found:string>"

    def place(at: Column, x: Column) -> Column:
        start = at["at"] + F.length(x["piece"])
        end = start + F.length(x["found"])
        return F.struct(
            end.alias("at"),
            F.concat(at["out"], F.array(F.struct(start.alias("start"), end.alias("end"), x["found"].alias("found")))).alias("out"))

    def join(at: Column, run: Column) -> Column:
        return F.struct((at["at"] + run["at"]).alias("at"), F.concat(at["out"], F.array(F.struct(at["at"].alias("by"), run["out"].alias("out")))).alias("out"))

    def summed(pairs: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("out"))
        runs = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(RUN)), lambda i: F.aggregate(F.slice(pairs, i, F.lit(RUN)), start, place))
        first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<by:int,out:array<{span}>>>").alias("out"))
        return F.flatten(F.transform(F.aggregate(runs, first, join, lambda s: s["out"]), lambda r: F.transform(r["out"], lambda x: F.struct(
            (x["start"] + r["by"]).alias("start"), (x["end"] + r["by"]).alias("end"), x["found"].alias("found")))))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(pattern), let(F.filter(pairs, lambda x: x["found"].isNotNull()), summed)).otherwise(F.array().cast(f"array<{span}>"))


def peak_entropy(chars: Column, alphabet: str) -> Column:
    """Highest Shannon entropy, in bits, of any full window over ``chars``.

    The state holds the count of each character of the alphabet in the window; a
    step changes the counts of the two characters that enter and leave.
    """
    def slide(state: Column, i: Column) -> Column:
        into = F.position(chars[i], F.lit(alphabet))
        out = F.when(i >= WINDOW, F.position(F.get(chars, i - WINDOW), F.lit(alphabet))).otherwise(0)
        counts = F.transform(state["counts"], lambda c, k: c + (k + 1 == into).cast("int") - (k + 1 == out).cast("int"))
        return let(counts, lambda n: F.struct(
            n.alias("counts"),
            F.when(i < WINDOW - 1, state["best"]).otherwise(F.greatest(state["best"], entropy(n))).alias("best")))

    def entropy(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda s, c: s - F.when(c > 0, c / WINDOW * F.log2(c / WINDOW)).otherwise(0.0))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, slide, lambda s: s["best"])


def is_random(candidate: Column) -> Column:
    """Whether a candidate's entropy marks it as a key; decided by its first class."""
    candidate = F.regexp_replace(candidate, HARMLESS, "")
    verdict = None
    for c in CLASSES:
        shown = F.lower(candidate) if c.alphabet.islower() else candidate
        hit = let(F.split(shown, ""), lambda chars: peak_entropy(chars, c.alphabet)) >= c.limit
        own = candidate.rlike(c.pattern)
        verdict = F.when(own, hit) if verdict is None else verdict.when(own, hit)
    return F.when(candidate.rlike(ALLOWED) | ~candidate.rlike(MIXED), False).otherwise(verdict)


def secret_spans(text: Column) -> Column:
    """All secrets of a text: structs (start, rank, end), sorted; rank indexes KINDS.

    A null or empty text has none.
    """
    def kind(spans: Column, rank: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"]))

    value = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 1)) >= ASSIGN_VALUE
    return F.sort_array(F.concat(
        kind(F.filter(located(text, ASSIGN), value), 0),
        kind(located(text, ACCESS), 1),
        kind(located(text, HEX), 2),
        kind(F.filter(located(text, CANDIDATE), lambda s: is_random(s["found"])), 3),
    ))


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every document: doc_id and ``secrets`` as :func:`secret_spans`.

    One row per input row, repeated rows included; a null text counts as empty.
    Only doc_id and text are read, so other columns may have any names.
    """
    return docs.select("doc_id", secret_spans(F.coalesce("text", F.lit(""))).alias("secrets"))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret replaced by a mark; overlapping ones share a mark.

    ``spans`` are sorted by start.  Plain text lies between a span and the furthest end
    of all spans before it.  Ends are looked up, and the text is cut, in runs of ``RUN``
    spans: finding a place in a text takes time in proportion to what lies before it.
    """
    def in_runs(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(items), F.lit(RUN)), lambda i: F.slice(items, i, F.lit(RUN)))

    def furthest(ends: Column, n: Column) -> Column:
        return F.coalesce(F.array_max(F.slice(ends, 1, n)), F.lit(0))

    def gaps(runs: Column) -> Column:
        tops = F.transform(runs, lambda r: F.array_max(r["end"]))
        starts = let(tops, lambda t: F.transform(runs, lambda r, k: F.struct(r.alias("run"), furthest(t, k).alias("from"))))
        return F.flatten(F.transform(starts, lambda x: F.transform(x["run"], lambda s, j: F.struct(
            F.greatest(x["from"], furthest(x["run"]["end"], j)).alias("from"), s["start"].alias("to")))))

    def cut(run: Column) -> Column:
        first = run[0]["from"]
        part = F.substring(text, first + 1, F.array_max(run["to"]) - first)
        return let(part, lambda p: F.transform(run, lambda g: F.substring(p, g["from"] - first + 1, g["to"] - g["from"])))

    plain = F.filter(let(in_runs(spans), gaps), lambda g: g["to"] >= g["from"])
    before = F.flatten(F.transform(let(plain, in_runs), cut))
    rest = F.substring(text, F.array_max(spans["end"]) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.array_join(F.concat(before, F.array(rest)), mark)).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """Documents with their secrets masked; ``n_chars`` follows where it exists.

    Rows, columns and null texts stay.
    """
    found = docs.select(F.struct("*").alias("row"), secret_spans(F.coalesce("text", F.lit(""))).alias("spans"))
    text = redacted(F.col("row.text"), F.col("spans"))
    changed = found.select("row", (F.size("spans") > 0).alias("hit"), text.alias("clean"))
    shape = {"text": F.col("clean"), "n_chars": F.when(F.col("hit"), F.length("clean").cast("long")).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return changed.select(*[shape.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
