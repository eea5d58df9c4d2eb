"""Line-first cleaning of documents.

Rules for navigation, boilerplate, symbols, shouting and punctuation judge each
line.  Failing lines are removed, and so are menus and page footers at a document's
edges, in any language.  A document that loses too much of its text is rejected.  All of it runs as built-in SQL functions inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import SPACE, let, words

SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_KEPT = 0.5  # share of its characters that a document must keep

# A line fails if one of these matches it.  No unbounded repeat holds a group: such
# repeats use a stack frame a turn and overflow on lines of a few thousand characters.
LINE_RULES = {
    # Three or more separators with little text between them: a menu or table row.
    "navigation": r"(?:[|»›•][^|»›•]{0,40}){3}",
    # Phrases that web pages carry around their text; a long paragraph may mention one.
    "boilerplate": r"(?i)\b(?:all rights reserved|cookie policy|accept (?:all )?cookies|privacy policy|terms of (?:use|service)"
                   r"|enable javascript|subscribe to our newsletter|sign in|log in|skip to content|lorem ipsum)\b",
    # Runs of symbols stuck to three words or more.
    "symbols": r"[#*$%&<>]{2}[^\n]*?[#*$%&<>]{2}[^\n]*?[#*$%&<>]{2}",
    # Three capitalised words in a row, each shouted with exclamation marks.
    "shouting": r"(?:\p{Lu}+[.,]?!{2,}[ \t]*){3}",
    # Twelve words or more without any punctuation mark.
    "punctuation": r"^[^\p{P}]*$",
}
UNPUNCTUATED = 12
PARAGRAPH = 40  # words from which a line is too long for boilerplate
# A menu or footer is a run of at least EDGE lines, each shorter than SHORT characters and
# without a mark that ends a sentence or part of one.
EDGE, SHORT = 3, 60
STOP = r"[.!?:;,…。！？：；，、؟۔।][\p{Pe}\p{Pf}\"']{0,3}[ \x09-\x0D]*$"


def fails(line: Column) -> Column:
    """Whether a line is to be removed."""
    length = F.size(F.split(F.trim(line), SPACE))
    sizes = {"punctuation": length >= UNPUNCTUATED, "boilerplate": length < PARAGRAPH}
    rules = [line.rlike(p) & sizes[name] if name in sizes else line.rlike(p) for name, p in LINE_RULES.items()]
    any_rule = rules[0]
    for r in rules[1:]:
        any_rule = any_rule | r
    return any_rule


def remaining(lines: Column) -> Column:
    """The lines that stay: those that no rule fails, between the edges.

    A text without any sentence, such as a list, has no edges.
    """
    def edge(first: Column) -> Column:
        return F.when(first > EDGE, first - 1).otherwise(0)

    running = F.transform(lines, lambda x: (F.length(x) >= SHORT) | x.rlike(STOP))
    edges = let(running, lambda r: F.struct(
        edge(F.array_position(r, True)).alias("top"), (F.size(r) - edge(F.array_position(F.reverse(r), True))).alias("end")))
    return let(edges, lambda e: F.filter(lines, lambda x, i: (i >= e["top"]) & (i < e["end"]) & ~fails(x)))


def repeated_words(w: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash.  Sorting (hash, position) puts repeats
    side by side; the windows' positions, sorted again, give the words that they
    cover without counting any twice.
    """
    def covered(h: Column) -> Column:
        at = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = let(at, lambda s: F.sort_array(F.transform(F.filter(
            s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])), lambda x: x["i"])))
        return let(again, lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3)))),
            F.lit(0), lambda s, x: s + x))

    windows = F.when(F.size(w) >= 4, F.transform(
        F.slice(w, 3, F.size(w)), lambda x, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), x)))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def measures(text: Column) -> Column:
    """A text's counts as one struct; ``text`` must not be null."""
    spoken = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    return let(text, lambda text: F.struct(
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        let(spoken, lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"),
            remaining(x).alias("good"),
            F.aggregate(x, F.lit(0).cast("long"), lambda s, y: s + F.length(y)).alias("chars"))).alias("lines"),
    ))


def clean(docs: DataFrame) -> DataFrame:
    """Judge every document and give its cleaned text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, kept_chars (characters of the lines that stay, over those of
    all lines with a word) and clean_text (the lines that stay; null if rejected).
    A null text counts as empty and is rejected for having too few words.  Each
    input row gives one row; columns other than doc_id and text are not read.
    """
    m = docs.select("doc_id", measures(F.coalesce("text", F.lit(""))).alias("m"))
    flat = m.select(
        "doc_id", F.col("m.words.n").alias("n_words"), "m.word_chars", "m.n_symbols",
        F.col("m.lines.repeated").alias("n_dup_lines"), F.col("m.words.repeated").alias("n_repeat_words"),
        F.array_join("m.lines.good", "\n").alias("clean_text"),
        (F.aggregate("m.lines.good", F.lit(0).cast("long"), lambda s, y: s + F.length(y)) / F.greatest("m.lines.chars", F.lit(1))).alias("kept_chars"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        flat.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("kept_chars") >= MIN_KEPT))
        .withColumn("clean_text", F.when(F.col("kept"), F.col("clean_text")))
    )
