"""Hard negatives for contrastive training, exact by inner product.

For each anchor and each of its best positives, the closest rows of other labels are mined
whose score lies within a band below the positive's.  Scores are inner products of vectors
scaled to whole numbers, so ties are ties.

Every row is stored with one-bit codes: the signs of its randomly rotated vector, with the
vector's alignment to them, then the signs of what that leaves over, rotated again, and so
on.  An anchor's rotated vector is cut into bit planes, and popcounts of planes and codes
estimate its product with every row.  By Cauchy-Schwarz the true product is no further from
the estimate than the product of the anchor's length and the last leftover's.  Only rows
whose interval can still reach an anchor's best ones get their whole-number score.

Anchors and rows are dealt into blocks, and every pair of blocks is one task that returns
the best rows it holds for each anchor.  Labels play no part in the dealing, so a frequent
label makes no large task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.common import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
BAND = (30, 90)  # percent of the positive's score
ANCHORS, ROWS = 4_096, 16_384  # anchors and rows in a task on average
PART = 8_192  # rows weighed at a time
LAYERS = 5  # codes of a row; each leaves over about 0.6 of the length before
PLANES = 8  # bit planes of an anchor
SLACK = 1e-9  # covers rounding in the bounds, relative to the vectors' lengths
LONGEST = 2.0**62  # squared length up to which scores fit in 64 bits
CODED = "id long, label string, vector array<long>, length double, code array<long>, scale array<double>, rest double"


@cache
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix; the same in every process."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the one-bit codes to batches of id, label and vector.

    In each layer the rotated vector is ``scale`` times its signs (-1 or 1) plus a leftover,
    which the next layer codes; ``rest`` is the length of the last one.
    """
    for batch in batches:
        vectors = batch.column("vector")
        size = vectors.value_lengths().to_numpy()
        length, rest = np.zeros((2, batch.num_rows))
        codes, scales = [[[]] * batch.num_rows for _ in range(2)]
        flat, ends = vectors.flatten().to_numpy().astype(float), np.concatenate([[0], np.cumsum(size)])
        for n in np.unique(size[size > 0]).tolist():
            at = np.flatnonzero(size == n)
            left = flat[ends[at][:, None] + np.arange(n)]
            length[at] = np.linalg.norm(left, axis=1)
            code, scale = [], []
            for _ in range(LAYERS):
                left = left @ rotation(n)
                code.append(packed(left > 0))
                scale.append(np.abs(left).mean(axis=1))
                left -= np.where(left > 0, 1, -1) * scale[-1][:, None]
            rest[at] = np.linalg.norm(left, axis=1)
            for k, c, x in zip(at, np.hstack(code).view(np.int64), np.stack(scale, axis=1), strict=True):
                codes[k], scales[k] = c, x
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(length), pa.array(codes, pa.list_(pa.int64())), pa.array(scales, pa.list_(pa.float64())), pa.array(rest)],
            ["id", "label", "vector", "length", "code", "scale", "rest"])


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.uint64)


class Block:
    """Rows of one vector length, as arrays; codes and scales lie layer by layer."""

    def __init__(self, table: pa.Table) -> None:
        self.id, self.length, self.rest = (table[c].to_numpy() for c in ("id", "length", "rest"))
        self.label = np.array(table["label"].to_pylist(), object)
        shape = (table.num_rows, -1) if table.num_rows else (0, 0)
        self.vector, code, scale = (table[c].combine_chunks().flatten().to_numpy().reshape(shape) for c in ("vector", "code", "scale"))
        self.code = code.view(np.uint64).T.reshape(LAYERS, -1, table.num_rows).copy()
        self.scale = scale.T.copy()


class Anchor:
    """One anchor's rotated vector in bit planes, for bounds on its products with rows."""

    def __init__(self, vector: np.ndarray) -> None:
        self.vector, self.length = vector, np.linalg.norm(vector.astype(float))
        self.layers = []
        turned = vector.astype(float)
        for _ in range(LAYERS):
            turned = turned @ rotation(len(vector))
            low = turned.min()
            step = (turned.max() - low) / (2**PLANES - 1) or 1.0
            levels = np.rint((turned - low) / step).astype(np.int64)
            near = low + levels * step
            planes = packed(np.vstack([np.ones((1, len(vector)), bool), levels >> np.arange(PLANES)[:, None] & 1 > 0]))
            weights = np.repeat([low, *(step * 2.0 ** np.arange(PLANES))], planes.shape[1])  # each plane's, word by word
            self.layers.append((planes, weights, near.sum(), np.abs(turned - near).sum()))

    def bounds(self, rows: Block, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that rows can have with the anchor."""
        about, off = 0.0, (rows.rest[part] + SLACK * rows.length[part]) * self.length
        for (planes, weights, total, error), code, scale in zip(self.layers, rows.code[:, :, part], rows.scale[:, part], strict=True):
            ones = np.bitwise_count(code & planes[:, :, None]).reshape(-1, code.shape[1]).astype(np.float64)
            about = about + scale * (2 * (weights @ ones) - total)  # the product with the signs is twice that with their ones, less the sum
            off = off + scale * error
        return about - off, about + off


def best(anchor: Anchor, rows: Block, usable: np.ndarray, bounds: list[tuple[np.ndarray, np.ndarray]], most: int,
         low: float = -np.inf, high: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``most`` best usable rows that score ``low`` to ``high``."""
    at, score = np.empty(0, np.int64), np.empty(0, np.int64)
    for first, (least, greatest) in zip(range(0, len(rows.id), PART), bounds, strict=True):
        allowed = usable[first:first + PART] & (greatest >= low) & (least <= high)
        if len(at) == most:
            allowed &= greatest >= score[-1]
        sure = least[allowed & (least >= low) & (greatest <= high)]
        if len(sure) >= most:  # so many rows score at least this
            allowed &= greatest >= np.partition(sure, -most)[-most]
        new = np.flatnonzero(allowed) + first
        found = rows.vector[new] @ anchor.vector
        inside = (found >= low) & (found <= high)
        at, score = np.append(at, new[inside]), np.append(score, found[inside])
        order = np.lexsort((rows.id[at], -score))[:most]
        at, score = at[order], score[order]
    return at, score


def tile(search: Callable) -> Callable:
    """A cogrouped function that runs ``search`` for each anchor of the left table."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        anchors, rows = Block(left), Block(right)
        found = []
        if len(rows.id) and rows.vector.shape[1]:
            for k in range(len(anchors.id)):
                anchor = Anchor(anchors.vector[k])
                bounds = [anchor.bounds(rows, slice(i, i + PART)) for i in range(0, len(rows.id), PART)]
                same = rows.label == anchors.label[k]
                for target, at, score in search(anchor, rows, same, bounds, left, k, anchors.id[k]):
                    found.append((np.full(len(at), anchors.id[k]), np.full(len(at), target), rows.id[at], score))
        columns = zip(*found, strict=True) if found else [[np.empty(0, np.int64)]] * 4
        return pa.table({n: np.concatenate(c).astype(np.int64) for n, c in zip(("anchor_id", "target", "id", "score"), columns, strict=True)})

    return run


def searched(anchors: DataFrame, rows: DataFrame, search: Callable, anchors_each: int, rows_each: int) -> DataFrame:
    """Run ``search`` for every anchor against all rows with vectors of its length."""
    sizes = rows.groupBy("size").agg(F.ceil(F.count("*") / rows_each).cast("int").alias("right_blocks"))
    sizes = stored(anchors.groupBy("size").agg(F.ceil(F.count("*") / anchors_each).cast("int").alias("left_blocks")).join(sizes, "size"), "negatives-blocks")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        places = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        block = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int")
        return df.join(F.broadcast(sizes), "size").select(df["*"], block.alias(own), places.alias(other)).groupBy("size", "left", "right")

    return dealt(anchors, "left", "right").cogroup(dealt(rows, "right", "left")).applyInArrow(
        tile(search), "anchor_id long, target long, id long, score long")


def ranked(found: DataFrame, most: int) -> DataFrame:
    """The best rows of every anchor and target over all blocks, with their rank."""
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def whole(vector: Column, scale: int) -> Column:
    """A vector's components times ``scale`` as whole numbers, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, band: tuple[int, int] = BAND,
                   scale: int = SCALE, anchors_each: int = ANCHORS, rows_each: int = ROWS) -> DataFrame:
    """Mine the hardest allowed negatives for the rows that the condition ``anchors`` names.

    ``rows`` has vec_id, label and embedding.  An anchor's positives are the ``positives``
    rows of its label with the highest scores; its negatives for each of them are the
    ``negatives`` rows of other labels that score highest between ``band`` percent of the
    positive's score.  Equal scores go by vec_id.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; a pair without negatives has no row.

    Rows without an id, a label or a vector, or with a null or non-finite component, take
    no part, nor do those so long that a score could leave 64 bits.  Rows are compared with
    vectors of the same length only.  Of rows that share an id, the one with the smallest
    label and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + (x.cast("double") * scale) ** 2)
    valid = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (square < LONGEST))
    single = valid.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    plain = single.select(F.col("vec_id").cast("long").alias("id"), F.col("row.label").cast("string").alias("label"), whole(F.col("row.embedding"), scale).alias("vector"))
    codes = stored(plain.mapInArrow(coded, CODED).withColumn("size", F.size("vector")), "negatives-codes")
    chosen = stored(codes.join(valid.filter(anchors).select(F.col("vec_id").cast("long").alias("id")).distinct(), "id", "left_semi"), "negatives-anchors")

    def closest(anchor, rows, same, bounds, _, k, own):
        yield (0, *best(anchor, rows, same & (rows.id != own), bounds, positives))

    near = stored(ranked(searched(chosen, codes, closest, anchors_each, rows_each), positives), "negatives-positives")
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("id").alias("positive"), "score")).alias("positives"))

    def within(anchor, rows, same, bounds, left, k, _):
        for p in left["positives"][k].as_py():
            low, high = -(-band[0] * p["score"] // 100), band[1] * p["score"] // 100
            if low <= high:
                yield (p["positive"], *best(anchor, rows, ~same, bounds, negatives, low, high))

    far = ranked(searched(chosen.join(wanted, "id"), codes, within, anchors_each, rows_each), negatives)
    return far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(
        near.select("anchor_id", F.col("id").alias("target"), F.col("score").alias("positive_score")), ["anchor_id", "target"]).select(
        "anchor_id", F.col("target").alias("positive_id"), "rank", "negative_id", "positive_score", "negative_score")
