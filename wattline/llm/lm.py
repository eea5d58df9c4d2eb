"""Language-model scoring with a hashed maximum-entropy model.

Token counts of the whole training part give a smoothed unigram score.  The model
predicts each token from hashed features of the two tokens before it: the last one,
the one before (a skip feature) and both together.  Its softmax is factored along a
Huffman tree whose leaves are the frequent words: each node on the way to a word is a
softmax over its branches, so every one of these words has a probability that depends
on its context, at a cost that grows with the logarithm of their number.  One more leaf
holds all rare words, which share it in proportion to their counts.

Every partition of the training part takes gradient steps from the same start, and the
results are averaged, weighted by how often each partition met a feature.  The number
of feature rows grows with the training tokens.  Frequent words are broadcast, a bounded
table; the counts of rare words reach their documents by a shuffled join.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import stored

FREQUENT = 100_000  # words whose counts are broadcast, at most
WAYS = 16  # branches of a node of the word tree
# Hashed feature rows for each root of the training tokens: contexts that recur grow about
# with the root, and so does the table that every partition returns.
ROWS_PER_ROOT = 16
STEP, STEP_TOKENS = 0.3, 4_096
BLOCK = 2_048  # decisions whose branches are weighed at a time
CHUNK = 32_768  # tokens scored at a time
TEXTS = 2_000  # texts held as tokens at a time


class Vocabulary(NamedTuple):
    """Frequent words with their counts, and the totals over all training tokens."""

    index: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    distinct: int

    def rest(self) -> float:
        """Smoothed count of all words that are not broadcast, unseen ones included."""
        return max(self.tokens - self.counts.sum(), 0) + 0.1 * (max(self.distinct - len(self.counts), 0) + 1)

    def rows(self) -> int:
        """Hashed feature rows: a power of two that grows with the training tokens."""
        return 1 << int(np.ceil(np.log2(ROWS_PER_ROOT * np.sqrt(self.tokens + 1))))


class Tree(NamedTuple):
    """The way from the root to every word, and the last leaf for all rare words.

    Word i takes the decisions ``first[i]`` to ``first[i + 1]`` - 1: at a node, a branch.
    ``shares`` holds the log of each branch's share of the training tokens.
    """

    first: np.ndarray
    nodes: np.ndarray
    branches: np.ndarray
    shares: np.ndarray  # (nodes, WAYS)


def tree(vocabulary: Vocabulary) -> Tree:
    """The Huffman tree over the frequent words and one leaf for the rest."""
    sizes = [*(vocabulary.counts + 0.1).tolist(), vocabulary.rest()]
    leaves = len(sizes)
    heap = [(c, i) for i, c in enumerate(sizes)]
    heapq.heapify(heap)
    parent, branch, shares = [0] * leaves, [0] * leaves, []
    take = (leaves - 2) % (WAYS - 1) + 2  # the first node takes fewer, so that the root is full
    while len(heap) > 1:
        below = [heapq.heappop(heap) for _ in range(min(take, len(heap)))]
        total = sum(c for c, _ in below)
        for k, (_, i) in enumerate(below):
            parent[i], branch[i] = len(shares), k
        shares.append([np.log(c / total) for c, _ in below] + [-np.inf] * (WAYS - len(below)))
        heapq.heappush(heap, (total, len(parent)))
        parent.append(0)
        branch.append(0)
        take = WAYS
    first, nodes, branches = [0], [], []
    for i in range(leaves):
        while i != len(parent) - 1:
            nodes.append(parent[i])
            branches.append(branch[i])
            i = leaves + parent[i]
        first.append(len(nodes))
    return Tree(np.array(first), np.array(nodes, np.int64), np.array(branches, np.int64), np.array(shares, np.float32).reshape(-1, WAYS))


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts in one array, and where each text begins and the last ends.

    Words are UTF-8 with A-Z lowered; an empty token, the end, follows those of every
    text.  Null counts as empty.
    """
    words = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # Splitting after a last blank leaves an empty word, as splitting an empty text does.
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(words, ""), words, pc.binary_join_element_wise(words, "", " ")))
    return split.flatten().cast(pa.binary()), split.offsets.to_numpy().astype(np.int64)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut to a size whose tokens fit in little memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, TEXTS):
            yield batch.slice(first, TEXTS)


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token counts of each batch of texts."""
    for batch in parts(batches):
        found = pc.value_counts(tokens(batch.column("text"))[0])
        yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])


def mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def examples(ids: np.ndarray, starts: np.ndarray, words: Tree, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The decisions that lead to every token: the token's position, the node, the
    branch taken, and the node's feature rows.

    ``starts`` are the positions at which texts begin; features don't cross them.
    """
    blank = 1 << 40
    one = np.concatenate([[blank], ids[:-1]])
    two = np.concatenate([[blank, blank], ids[:-2]])[:len(ids)]
    one[starts] = blank
    two[starts] = blank
    second = starts + 1
    two[second[second < len(ids)]] = blank
    last = mixed(one.astype(np.uint64) + np.uint64(1 << 50))
    skip = mixed(two.astype(np.uint64) + np.uint64(1 << 51))
    steps = words.first[ids + 1] - words.first[ids]
    at = np.repeat(np.arange(len(ids)), steps)
    way = np.arange(len(at)) + np.repeat(words.first[ids] - np.cumsum(steps) + steps, steps)
    nodes = words.nodes[way]
    salt = mixed(nodes.astype(np.uint64) + np.uint64(1))
    shift = np.uint64(65 - rows.bit_length())
    features = np.stack([((h[at] ^ salt) * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64) for h in (last, skip, mixed(last ^ (skip >> np.uint64(7))))])
    return at, nodes, words.branches[way], features


def odds(weights: np.ndarray, shares: np.ndarray, nodes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every branch's odds at the nodes, and their sums.

    They start as shares that add up to one and move little, so no maximum is taken out.
    """
    z = shares.take(nodes, axis=0)
    for r in rows:
        z += weights.take(r, axis=0)
    np.exp(z, out=z)
    return z, z @ np.ones(WAYS, np.float32)


def log_chances(weights: np.ndarray, shares: np.ndarray, nodes: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log probability of the branches chosen, a block that fits in the cache at a time."""
    out = np.empty(len(nodes))
    for i in range(0, len(nodes), BLOCK):
        cut = slice(i, i + BLOCK)
        z, total = odds(weights, shares, nodes[cut], rows[:, cut])
        out[cut] = np.log(z[np.arange(len(z)), chosen[cut]] / total)
    return out


def put(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Set whole rows of a table, each copied as one item."""
    item = f"V{table.itemsize * table.shape[1]}"
    np.put(table.view(item), rows, values.view(item))


def descend(weights: np.ndarray, squares: np.ndarray, seen: np.ndarray, shares: np.ndarray, nodes: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> None:
    """One adaptive gradient step, in place, on the rows that occur.

    A row met once moves in proportion to its error, one met often by up to ``STEP``.
    The large tables are read and written once for each row met, in their order.
    """
    # Sorted by row; the low bits tell the decision and which of its rows it is.
    keys = (rows << 32 | np.arange(0, 4 * len(nodes), 4) + np.arange(len(rows))[:, None]).ravel()
    keys.sort()
    slots = keys & 0xFFFFFFFF
    keys >>= 32
    new = np.append(True, keys[1:] != keys[:-1])
    bounds = np.append(np.flatnonzero(new), len(keys))
    met = keys[bounds[:-1]]
    places = np.empty(4 * len(nodes), np.int64)
    places[slots] = np.cumsum(new) - 1
    places = places.reshape(-1, 4).T[:len(rows)]
    old = weights.take(met, axis=0)
    slope = np.empty((len(nodes), WAYS), np.float32)
    for i in range(0, len(nodes), BLOCK):
        cut = slice(i, i + BLOCK)
        z, total = odds(old, shares, nodes[cut], places[:, cut])
        np.divide(z, total[:, None], out=slope[cut])
    slope[np.arange(len(chosen)), chosen] -= 1
    source = slots >> 2
    for i in range(0, len(met), BLOCK):
        at, ends = met[i:i + BLOCK], bounds[i:i + BLOCK + 1]
        times = np.diff(ends)
        # The first error of each row is copied; only further ones are summed.
        total = slope.take(source[ends[:-1]], axis=0)
        again = np.flatnonzero(times > 1)
        further = source[ends[0]:ends[-1]][~new[ends[0]:ends[-1]]]
        cells = np.repeat(np.arange(0, len(again) * WAYS, WAYS), times[again] - 1)[:, None] + np.arange(WAYS)
        sums = np.bincount(cells.ravel(), slope.take(further, axis=0).ravel(), len(again) * WAYS).astype(np.float32).reshape(-1, WAYS)
        put(total, again, total.take(again, axis=0) + sums)
        seen[at] += times
        grown = squares.take(at, axis=0)
        grown += total * total
        put(squares, at, grown)
        grown += 1
        np.sqrt(grown, out=grown)
        total *= STEP
        total /= grown
        put(weights, at, old[i:i + BLOCK] - total)


def runs(bounds: np.ndarray, most: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Whole texts in runs of about ``most`` tokens: the tokens, and where texts start in them."""
    first = 0
    while first < len(bounds) - 1:
        last = min(int(np.searchsorted(bounds, bounds[first] + most)), len(bounds) - 1)
        yield slice(bounds[first], bounds[last]), bounds[first:last] - bounds[first]
        first = last


def numbered(words: pa.Array, frequent: pa.Array) -> np.ndarray:
    """Each word's place among the frequent ones, or their number for any other word."""
    return pc.fill_null(pc.index_in(words, frequent), len(frequent)).to_numpy().astype(np.int64)


def vocabulary(training: DataFrame, frequent: int = FREQUENT) -> tuple[Vocabulary, DataFrame]:
    """Counts of all tokens of the training texts: the frequent ones, and the table."""
    words = training.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("c"))
    words = stored(words, "lm-words")
    total = words.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = words.orderBy(F.desc("c"), "word").limit(frequent).toArrow()
    index = {w: i for i, w in enumerate(top["word"].to_pylist())}
    return Vocabulary(index, top["c"].to_numpy().astype(np.float64), total["n"], total["v"]), words


def trained(training: DataFrame, known) -> np.ndarray:
    """Weights after one pass of distributed gradient updates over the texts.

    ``known`` is the broadcast vocabulary and its tree.  Partitions return the weights of
    the rows they met; the average comes from an ordinary aggregation.  There are as many
    partitions as cores, so that what they return doesn't grow with the number of files.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, words = known.value
        frequent = pa.array(list(vocabulary.index), pa.binary())
        weights = np.zeros((vocabulary.rows(), WAYS), np.float32)
        squares, seen = np.zeros_like(weights), np.zeros(len(weights))
        for batch in parts(batches):
            found, bounds = tokens(batch.column("text"))
            ids = numbered(found, frequent)
            for cut, starts in runs(bounds, STEP_TOKENS):
                _, nodes, chosen, rows = examples(ids[cut], starts, words, len(weights))
                if len(nodes):
                    descend(weights, squares, seen, words.shares, nodes, rows, chosen)
        met = np.flatnonzero(seen)
        for i in range(0, len(met), CHUNK):
            rows = met[i:i + CHUNK]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(seen[rows]), *[pa.array(c) for c in weights[rows].T]], ["row", "seen", *[f"w{k}" for k in range(WAYS)]])

    columns = ", ".join(f"w{k} float" for k in range(WAYS))
    cores = training.sparkSession.sparkContext.defaultParallelism
    sums = training.select("text").coalesce(cores).mapInArrow(run, f"row long, seen double, {columns}").groupBy("row").agg(
        *[(F.sum(F.col(f"w{k}") * F.col("seen")) / F.sum("seen")).cast("float").alias(f"w{k}") for k in range(WAYS)]).toArrow()
    weights = np.zeros((known.value[0].rows(), WAYS), np.float32)
    for k in range(WAYS):
        weights[sums["row"].to_numpy(), k] = sums[f"w{k}"].to_numpy()
    return weights


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text with counts and model learnt from ``training``'s texts.

    Returns doc_id, n_tokens, n_known (tokens that training has seen), train_tokens,
    base_score (unigram log10 probability with 0.1 added to each count) and score (the
    model's log10 probability).  A null text counts as empty: one token, the end.
    Repeated rows each get their score; without training texts every token is unseen.
    """
    context = docs.sparkSession.sparkContext
    words, table = vocabulary(training)
    known = context.broadcast((words, tree(words)))
    weights = context.broadcast(trained(training, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, ways = known.value
        table = weights.value
        logs = np.append(np.log10(v.counts + 0.1), 0)  # rare words follow by the join
        frequent = pa.array(list(v.index), pa.binary())
        for batch in parts(batches):
            found, bounds = tokens(batch.column("text"))
            ids = numbered(found, frequent)
            value = np.empty(len(ids))
            for cut, starts in runs(bounds, CHUNK):
                at, nodes, chosen, rows = examples(ids[cut], starts, ways, len(table))
                value[cut] = np.bincount(at, log_chances(table, ways.shares, nodes, rows, chosen), cut.stop - cut.start) / np.log(10)
            outside = ids == len(frequent)
            others = np.add.reduceat(outside.astype(np.int64), bounds[:-1])
            unlisted = found.filter(pa.array(outside)).to_pylist()
            rare = [Counter(unlisted[a:b]) for a, b in pairwise([0, *np.cumsum(others).tolist()])]
            size = np.diff(bounds)
            out = {"n_tokens": size, "n_known": size - others, "unigram": np.add.reduceat(logs[ids], bounds[:-1]),
                   "model": np.add.reduceat(value, bounds[:-1]), "others": others,
                   "rare": [list(c) for c in rare], "times": [list(c.values()) for c in rare]}
            types = {"n_tokens": pa.int64(), "n_known": pa.int64(), "unigram": pa.float64(), "model": pa.float64(),
                     "others": pa.int64(), "rare": pa.list_(pa.binary()), "times": pa.list_(pa.int32())}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), *[pa.array(out[k], t) for k, t in types.items()]], ["doc_id", "key", *types])

    scored = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"), "text").mapInArrow(
        run, "doc_id long, key long, n_tokens long, n_known long, unigram double, model double, others long, rare array<binary>, times array<int>")
    scored = stored(scored, "lm-scored")
    rare = scored.select("key", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("key", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
    added = rare.join(table, "word", "left").groupBy("key").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 0.1)).alias("logs"),
        F.sum(F.when(F.col("c").isNotNull(), F.col("times")).otherwise(0)).alias("known"))
    copies = scored.groupBy("key").agg(F.count("*").alias("copies"))  # texts that repeat add up in `added`
    added = stored(added.join(copies, "key").select(F.col("key").alias("of"), F.expr("logs / copies").alias("logs"), F.expr("known div copies").alias("known")), "lm-rare")
    whole = float(np.log10(words.tokens + 0.1 * (words.distinct + 1)))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare", "times").join(added, F.col("key") == F.col("of"), "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("unigram") + logs - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("model") + logs - F.col("others") * float(np.log10(words.rest()))).alias("score"))
