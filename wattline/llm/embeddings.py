"""Near-duplicate embeddings by int8 tile products with error bounds.

Vectors of a label are dealt into blocks, and every pair of blocks is one tile.  A
tile multiplies the blocks' int8 codes; with each vector's exact quantisation error
known, the product bounds the true cosine from both sides.  Only pairs that the
bounds leave open are computed again in double precision.  Tiles return a count and
one link per vector, never their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import stored
from wattline.llm.components import components

SIMILAR = 0.98
BLOCK = 2048  # vectors in a block on average; a tile holds two blocks
PAIRS = 65_536  # pairs looked at closely at a time
SLACK = 1e-9  # covers rounding in the bounds themselves
COARSE = 1e-6  # covers rounding where products are compared in single precision


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, scales and error norms of unit vectors.

    The codes are held as floats wide enough for exact products.
    """
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    return codes.astype(np.float32 if unit.shape[1] * 127**2 < 2**24 else np.float64), scale, error


def linked(left: np.ndarray, right: np.ndarray, similar: float) -> np.ndarray:
    """Which rows of ``left`` and ``right``, unit vectors, have cosine >= similar."""
    (a, scale_a, error_a), (b, scale_b, error_b) = quantised(left), quantised(right)
    product = a @ b.T
    # |xy - x'y'| <= |x||y - y'| + |x - x'||y'|, and |y'| <= 1 + |y - y'|.
    # The widest bound of a row rules most pairs out; the rest get bounds of their own.
    widest = error_b.max(initial=0)
    least = (similar - widest - error_a * (1 + widest) - COARSE) / scale_a
    near = product * scale_b.astype(product.dtype) >= least.astype(product.dtype)[:, None]
    rows, columns = np.nonzero(near)
    for i in range(0, len(rows), PAIRS):
        r, c = rows[i:i + PAIRS], columns[i:i + PAIRS]
        about = product[r, c] * scale_a[r] * scale_b[c]
        bound = error_b[c] + error_a[r] * (1 + error_b[c]) + SLACK
        sure = about - bound >= similar
        unclear = np.flatnonzero((about + bound >= similar) & ~sure)
        sure[unclear] = np.einsum("ij,ij->i", left[r[unclear]], right[c[unclear]]) >= similar
        near[r, c] = sure
    return near


def tile(similar: float):
    """The function that turns a tile's vectors into (node, links, root) rows."""
    def run(table: pa.Table) -> pa.Table:
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        block, copies, node = (table[c].to_numpy() for c in ("block", "copies", "node"))
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps extreme values from overflowing
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        near = linked(vectors[left], vectors[right], similar)
        if i == j:
            np.fill_diagonal(near, False)
        over = lambda f, x, axis, first: f(np.broadcast_to(x, near.shape), axis=axis, where=near, initial=first)
        links = np.zeros(table.num_rows, np.int64)
        links[left] = over(np.sum, copies[right], 1, 0)
        if i != j:
            links[right] = over(np.sum, copies[left][:, None], 0, 0)
        root = np.arange(table.num_rows)
        far = table.num_rows
        while True:  # smallest row reachable inside the tile
            new = root.copy()
            new[left] = np.minimum(new[left], over(np.min, new[right], 1, far))
            new[right] = np.minimum(new[right], over(np.min, new[left][:, None], 0, far))
            if (new == root).all():
                break
            root = new
        hit = links > 0
        return pa.table({"node": node[hit], "links": links[hit], "root": node[root[hit]]})

    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(rows: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Links and components of vectors of the same label with cosine >= ``similar``.

    Returns one row per input row: vec_id, n_links (other vectors linked to it),
    component_id (smallest vec_id that links reach) and kept (whether that is its
    own).  A vector with a null label, no direction or another length than the rest
    links with nothing of theirs.  Equal vectors are compared once and counted as
    often as they occur, so thousands of copies cost no more than one.
    """
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))
    keyed = rows.select("vec_id", "label", vector.alias("vector"))
    keyed = keyed.withColumn("node", F.when(F.col("label").isNotNull() & usable(F.col("vector")), F.xxhash64("label", "vector")))
    keyed = stored(keyed, "vectors")
    single = stored(keyed.filter("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("length", F.size("vector")), "vectors-single")
    sizes = stored(single.groupBy("label", "length").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "vector-blocks")
    tiles = (
        single.join(sizes, ["label", "length"])
        .withColumn("block", F.pmod("node", "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", "length", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                "block", "node", "copies", "vector"))
    found = stored(tiles.groupBy("label", "length", "i", "j").applyInArrow(tile(similar), "node long, links long, root long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select("node", "root"))
    known = stored(single.select("node", "copies").join(links, "node", "left").join(roots, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")), "vector-known")
    joined = keyed.select("vec_id", "node").join(known, "node", "left")
    smallest = stored(joined.filter("root is not null").groupBy("root").agg(F.min("vec_id").alias("first_id")), "vector-first")
    return joined.join(smallest, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("first_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
