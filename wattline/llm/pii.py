"""Personal data: format matches, and boosted trees over further candidates.

E-mail addresses, IP addresses, payment cards and telephone numbers in their full
form are found by pattern and check.  High-recall generators then propose every
number-like and address-like span, overlapping ones too.  Boosted trees judge a
proposal by its format and context; they learn from proposals that do or don't lie
in a checked match, and from checked matches rewritten in the forms that the checks
miss: addresses with "(at)" and "(dot)", telephone numbers without country code.
Every text takes part in that: proposals with equal features are counted together, and
each level of a tree needs only sums over these counts.  A threshold calibrated on
held-out documents picks the spans to add, such as a telephone number without its
country code.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import stored

# Kinds of span in the order that breaks ties.
KINDS = ("email", "ip", "card", "phone", "likely")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only, which finds the same matches.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBERS = (
    re.compile(r"(?<![0-9])\(?[0-9][0-9 ().-]{5,22}[0-9](?![0-9])"),
    re.compile(r"(?<![0-9])[0-9]{3,4}[ .-][0-9]{3,4}(?:[ .-][0-9]{3,4}){0,2}(?![0-9])"),
)
NUMBER_LIKE = re.compile(r"[0-9][0-9 ().-]{5}")  # part of every match of NUMBERS, and quick to rule out
AT = re.compile(r"(?=\(at\)|\[at\]| at )")
HOST = re.compile(r"(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z]{2,10})+")
CONTEXT = (
    re.compile(r"(?i)phone|tel|call|fax|mobile|cell|whatsapp|contact"),
    re.compile(r"(?i)card|visa|master|amex|iban|account|payment"),
    re.compile(r"(?i)mail|write to|reach"),
    re.compile(r"(?i)isbn|issn|order|invoice|version|page|vol|fig|no\."),
)
PER_TEXT = 20  # what the proposals of a text weigh together in training, at most
ONE = 1_000_000  # weight of a proposal; whole numbers add up the same in any order
TOP = 255  # larger features count as this
FEW = 100_000  # kinds of example that are held in memory at once
GRID = 10_000  # steps of the threshold
TREES, DEPTH, RATE, PRECISION = 40, 3, 0.3, 0.98


def luhn(digits: str) -> bool:
    """Whether a number passes the check that payment cards use."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def checked(text: str) -> list[tuple[int, int, int]]:
    """Full-form matches (start, kind, end) of a text, sorted; kind indexes KINDS."""
    found, end = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append((start, 0, end))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def proposals(text: str) -> list[tuple[int, int]]:
    """Spans (start, end) that might be personal data; they may overlap."""
    found = {m.span() for p in NUMBERS for m in p.finditer(text)} if NUMBER_LIKE.search(text) else set()
    end = 0
    for at in AT.finditer(text):
        stop = at.start() - (text[at.start() - 1:at.start()] == " ")
        start = stop
        while start > max(end, stop - 64) and text[start - 1] in LOCAL:
            start -= 1
        if start < stop and (host := HOST.match(text, at.start())):
            end = host.end()
            found.add((start, end))
    return sorted(found)


class Places:
    """Where a text's matches lie.  Questions take a search in a sorted list, so texts
    with very many matches stay fast."""

    def __init__(self, found: list[tuple[int, int, int]]):
        self.starts = [s for s, _, _ in found]
        self.reach = [0, *accumulate((e for _, _, e in found), max)]  # furthest end of the first matches

    def hold(self, start: int, end: int) -> bool:
        """Whether a span lies inside one match."""
        return self.reach[bisect_right(self.starts, start)] >= end

    def touch(self, start: int, end: int) -> bool:
        """Whether a span overlaps a match."""
        return self.reach[bisect_left(self.starts, end)] > start


def spread(items: list, most: int) -> list[tuple]:
    """Every item with its weight: ``ONE``, or less where more than ``most`` share theirs."""
    return [(x, max(1, ONE * most // max(most, len(items)))) for x in items]


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a span and words around it."""
    s, before = text[start:end], text[max(0, start - 30):start]
    digits = "".join(c for c in s if "0" <= c <= "9")
    groups = re.findall(r"[0-9]+", s)
    return [
        len(s), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        s.count("."), s.count("-"), s.count(" "), s.count("("), "(at)" in s or "[at]" in s, " at " in s, "(dot)" in s or "[dot]" in s, ". " in s,
        luhn(digits) if digits else 0, before.endswith("+") or before[-3:].startswith("+"),
        *[bool(c.search(before)) for c in CONTEXT],
    ]


def disguised(text: str, start: int, kind: int, end: int, way: int) -> list[float] | None:
    """Features of a checked address or telephone number in a form that the checks
    miss; ``way`` picks the form.  None if the generators don't propose it."""
    s = text[start:end]
    if KINDS[kind] == "email":
        at, dot = ((" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" (at) ", "."))[way % 4]
        if way // 4 % 2:  # digits in most of a table's addresses shouldn't become their mark
            s = re.sub("[0-9]", "", s)
        name, host = s.split("@")
        s = name + at + host.replace(".", dot)
    elif KINDS[kind] == "phone":
        s = re.sub(r"^\+(?:[0-9]{1,3}[ .-]+(?=[(0-9])|[0-9])", "", s)
    else:
        return None
    before = text[max(0, start - 30):start]
    place = len(before), len(before) + len(s)
    around = before + s + text[end:end + 30]
    return features(around, *place) if place in proposals(around) else None


class Trees(NamedTuple):
    """Boosted trees whose levels each ask one question: feature > limit."""

    asks: np.ndarray  # (trees, depth)
    limits: np.ndarray
    leaves: np.ndarray  # (trees, 2 ** depth)
    threshold: float


def leaf(x: np.ndarray, asks: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return ((x[:, asks] > limits) << np.arange(len(asks))).sum(axis=1)


def likelihood(model: Trees, x: np.ndarray) -> np.ndarray:
    z = np.zeros(len(x))
    for asks, limits, leaves in zip(model.asks, model.limits, model.leaves, strict=True):
        z += leaves[leaf(x, asks, limits)]
    return 1 / (1 + np.exp(-z))


def boost(x: np.ndarray, y: np.ndarray, held: np.ndarray) -> Trees:
    """Boosted trees of examples in memory: features, truth, and whether they calibrate."""
    return grown(lambda f: f(x.astype(np.uint8), y, held, np.ones(len(x))), x.shape[1])


def grown(total: Callable[[Callable[..., np.ndarray]], np.ndarray], columns: int) -> Trees:
    """Boost trees on the examples outside ``held``; calibrate the threshold on those in it.

    ``total`` adds up what a function makes of parts of the examples: their features
    (``columns`` numbers up to ``TOP``), truth, ``held`` and weight.  The threshold is
    the lowest one whose held-out selection has the wanted precision; without positive
    examples nothing is selected.
    """
    model = Trees(np.zeros((0, DEPTH), int), np.zeros((0, DEPTH)), np.zeros((0, 2**DEPTH)), 2.0)
    if not total(lambda x, y, held, n: np.bincount(held[y], minlength=2)).all():
        return model
    for _ in range(TREES):
        asks, limits = np.zeros(0, int), np.zeros(0)
        for level in range(DEPTH):
            def errors(x, y, held, n, model=model, asks=asks, limits=limits, size=columns * (TOP + 1) << level):
                """Slope and curvature of the loss by leaf, feature and value."""
                x, y, n = x[~held], y[~held], n[~held]
                p = likelihood(model, x)
                cell = ((leaf(x, asks, limits)[:, None] * columns + np.arange(columns)) * (TOP + 1) + x).ravel()
                return np.concatenate([np.bincount(cell, np.repeat(v, columns), size) for v in (n * (y - p), n * p * (1 - p))])

            below = total(errors).reshape(2, -1, columns, TOP + 1).cumsum(axis=3)
            sides = np.concatenate([below, below[..., -1:] - below], axis=1)  # leaves of "no", then of "yes"
            gains = (sides[0] ** 2 / (sides[1] + 1)).sum(axis=0)
            # Questions that part the examples alike tie whatever the order of the sums.
            ask, limit = np.unravel_index(np.argmax(np.round(gains / max(gains.max(), 1e-9), 9)), gains.shape)
            asks, limits = np.append(asks, ask), np.append(limits, limit)
        slope, curve = sides[:, :, ask, limit]
        model = Trees(np.vstack([model.asks, asks]), np.vstack([model.limits, limits]), np.vstack([model.leaves, RATE * slope / (curve + 1)]), 2.0)

    def chances(x, y, held, n):
        """Weight of the false and the true held-out examples by likelihood."""
        step = (likelihood(model, x[held]) * GRID).astype(int)
        return np.bincount(step * 2 + y[held], n[held], 2 * GRID + 2)

    chosen = total(chances).reshape(-1, 2)[::-1].cumsum(axis=0)[::-1]
    good = np.flatnonzero((chosen[:, 1] > 0) & (chosen[:, 1] >= PRECISION * chosen.sum(axis=1)))
    return model._replace(threshold=good[0] / GRID) if len(good) else model


def examples(text: str, way: int, per_text: int) -> Iterator[tuple[list[float], bool, int]]:
    """What a text teaches: features, whether they are of personal data, and the weight."""
    sure = checked(text)
    places = Places(sure)
    for (start, end), n in spread(proposals(text), per_text):
        yield features(text, start, end), places.hold(start, end), n
    for i, ((start, kind, end), n) in enumerate(spread(sure, per_text)):
        if (hidden := disguised(text, start, kind, end, way + i)) is not None:
            yield hidden, True, n


def arrays(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Features, truth, ``held`` and weight of counted examples."""
    x = np.frombuffer(b"".join(batch["x"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    y, held, n = (np.array(batch[c].to_pylist()) for c in ("y", "held", "n"))
    return x, y, held, n / ONE


def train(docs: DataFrame, per_text: int = PER_TEXT, few: int = FEW) -> Trees:
    """Learn from the proposals in all texts.  Those of one text weigh at most as much as
    ``per_text``, so that a table of numbers doesn't outweigh the rest.

    A proposal counts as personal data if it lies in a checked match or is a disguised
    one.  Up to ``few`` different examples are added up here, more of them by Spark.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[bytes, bool, bool]] = Counter()
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                for x, y, n in examples(text.as_py(), key // 4, per_text):
                    found[bytes(min(int(v), TOP) for v in x), y, key % 4 == 0] += n
            x, y, held = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict({"x": pa.array(x, pa.binary()), "y": pa.array(y, pa.bool_()), "held": pa.array(held, pa.bool_()),
                                              "n": pa.array(found.values(), pa.int64())})

    keys = docs.filter("text is not null").select(F.xxhash64("doc_id", "text").alias("key"), "text")
    rows = keys.mapInArrow(run, "x binary, y boolean, held boolean, n long").groupBy("x", "y", "held").agg(F.sum("n").alias("n"))
    rows = stored(rows, "pii-examples")
    count, columns = rows.count(), len(features("", 0, 0))
    if not count:
        return boost(np.zeros((0, columns)), np.zeros(0, bool), np.zeros(0, bool))
    if count <= few:
        known = arrays(rows.orderBy("x", "y", "held").toArrow())
        return grown(lambda f: f(*known), columns)

    def total(f: Callable[..., np.ndarray]) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [0]
            for batch in batches:
                if batch.num_rows:
                    sums = f(*arrays(batch)) + sums
            yield pa.RecordBatch.from_pydict({"sums": pa.array([sums], pa.list_(pa.float64()))})

        return sum(np.array(s) for s in rows.mapInArrow(part, "sums array<double>").toArrow()["sums"].to_pylist())

    return grown(total, columns)


def scan(docs: DataFrame, model: Trees) -> DataFrame:
    """Personal data of every document: doc_id and ``spans``, structs (start, rank, end).

    Checked matches always stay; likely ones are added where they overlap none.  A
    null text counts as empty.  One row per input row; other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def spans(text: str) -> list[dict]:
        found = checked(text)
        places = Places(found)
        open_to = [p for p in proposals(text) if not places.touch(*p)] if len(shared.value.leaves) else []
        if open_to:
            p = likelihood(shared.value, np.minimum([features(text, *o) for o in open_to], TOP))
            end = 0
            for (start, stop), likely in zip(open_to, p, strict=True):
                if likely >= shared.value.threshold and start >= end:
                    found.append((start, 4, stop))
                    end = stop
        return [{"start": s, "rank": k, "end": e} for s, k, e in sorted(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "spans": pa.array([spans(t.as_py() or "") for t in batch.column("text")], kind)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<start:int,rank:int,end:int>>")
