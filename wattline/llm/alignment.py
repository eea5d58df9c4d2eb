"""How the tokens of two tokenizers line up on the same texts.

Tokenizer A is a byte-level BPE vocabulary, B a sentencepiece model.  Both spell the same
bytes, so the byte offsets where tokens of both end cut a text into groups, and every
overlap of an A token with a B token is a link.

Most links join an A token to the B token with the same bytes.  These are known from the
vocabularies alone: they are counted in one vector as long as A's vocabulary per partition.
Only the other, irregular links are counted in a shuffle of id pairs.  To score documents,
the counts of the commonest pairs are broadcast, a bounded table, and rare pairs meet
theirs in a join.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import bpe
from wattline.llm.common import stored

CHUNK = 1_000_000  # characters aligned at a time; a longer text is aligned alone
FREQUENT = 500_000  # irregular pairs whose counts are broadcast, at most
STEPS = 8  # histogram steps for each doubling of a count
MATCHED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>, groups_sha256 string"


class Tokenizers(NamedTuple):
    """Both tokenizers with the bytes of their tokens."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    same: np.ndarray  # for each A id the B id with the same bytes, or -1
    texts: np.ndarray  # ids as text with the mark that follows: A in a group, A last, B in a group, B last


def loaded(a_file: bytes, b_file: bytes) -> Tokenizers:
    """Tokenizers from the content of a JSON vocabulary (A) and a sentencepiece model (B)."""
    codec = bpe.Codec(a_file)
    merged = [i for _, i in codec.pairs.values()]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary don't follow its merges")
    special = set(codec.special.values())
    ranks = {t: i for i, t in codec.bytes_of.items() if i not in special}
    a = tiktoken.Encoding("a", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_proto=b_file)

    def spelled(i: int) -> bytes:
        piece = b.id_to_piece(i)
        if b.is_byte(i):
            return bytes([int(re.fullmatch("<0x(..)>", piece)[1], 16)])
        return piece.replace("▁", " ").encode()

    b_bytes = [spelled(i) for i in range(b.get_piece_size())]
    a_bytes = [codec.bytes_of.get(i, b"") for i in range(max(codec.bytes_of) + 1)]
    usual = {t: i for i, t in reversed(list(enumerate(b_bytes))) if not (b.is_control(i) or b.is_unknown(i) or b.is_byte(i))}
    same = np.array([-1 if i in special else usual.get(t, -1) for i, t in enumerate(a_bytes)])
    texts = [f"{i}{mark}" for size, marks in ((len(a_bytes), ",|"), (len(b_bytes), ",;")) for i in range(size) for mark in marks]
    return Tokenizers(a, b, a_bytes, b_bytes, same, np.array(texts, object))


_loaded: dict[str, Tokenizers] = {}


def tokenizers(a_file: bytes, b_file: bytes) -> Tokenizers:
    """This process's tokenizers for two files, kept between tasks."""
    key = hashlib.sha256(a_file + b_file).hexdigest()
    if key not in _loaded:
        _loaded[key] = loaded(a_file, b_file)
    return _loaded[key]


def tokenized(t: Tokenizers, texts: list[str]) -> tuple[list[int], list[np.ndarray], list[np.ndarray]]:
    """Positions of the texts that both tokenizers spell whole, and their ids."""
    kept, a_ids, b_ids = [], [], []
    for k, (text, b) in enumerate(zip(texts, t.b.encode(texts, num_threads=1), strict=True)):
        # The byte-level vocabulary spells any text; B may change or drop characters.
        if text and b"".join(map(t.b_bytes.__getitem__, b)) == b" " + text.encode():
            kept.append(k)
            a_ids.append(t.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64))
            b_ids.append(np.array(b, np.int64))
    return kept, a_ids, b_ids


def matched_chunk(t: Tokenizers, a_size: np.ndarray, b_size: np.ndarray, texts: list[str]) -> dict[str, list]:
    """The columns of :func:`matched` from ``n_a`` on, for a few texts."""
    n = len(texts)
    kept, a_ids, b_ids = tokenized(t, texts)
    out: dict[str, list] = {c: [0] * n for c in ("n_a", "n_b", "n_groups", "n_links")}
    out |= {c: [[]] * n for c in ("same", "same_times", "pairs", "pair_times")} | {"groups_sha256": [""] * n}
    if not kept:
        return out
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    a_end, b_end = np.cumsum(a_size[a]), np.cumsum(b_size[b])
    ends = np.zeros((2, a_end[-1] + 1), bool)  # where tokens of A and B end
    ends[0, a_end] = ends[1, b_end] = True
    # Two neighbouring ends, of whichever tokenizer, enclose exactly one link.
    cut = np.flatnonzero(ends[0] | ends[1])
    of_a, of_b = ends[0, cut], ends[1, cut]
    i, j = np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b
    both = of_a & of_b
    doc = np.repeat(np.arange(len(kept)), [len(x) for x in a_ids])[i]

    # Groups as text: A's ids of a group, then B's.
    last = both.nonzero()[0]
    a_until, b_until = i[last] + 1, j[last] + 1
    a_many, b_many = np.diff(a_until, prepend=0), np.diff(b_until, prepend=0)
    a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_last[a_until - 1] = b_last[b_until - 1] = 1
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.repeat(b_until - b_many, a_many)] = 2 * a + a_last
    order[np.arange(len(b)) + np.repeat(a_until, b_many)] = 2 * (len(a_size) + b) + b_last
    marks = np.cumsum([len(x) + len(y) for x, y in zip(a_ids, b_ids, strict=True)])

    # Distinct links of each text, with the number of times that they occur.
    bits = max(len(a_size), len(b_size)).bit_length()
    keys, times = np.unique(doc << 2 * bits | a[i] << bits | b[j], return_counts=True)
    at, left, right = keys >> 2 * bits, keys >> bits & (1 << bits) - 1, keys & (1 << bits) - 1
    plain = t.same[left] == right
    cuts = [np.searchsorted(x, np.arange(1, len(kept))) for x in (at[plain], at[~plain])]
    lists = {"same": np.split(left[plain], cuts[0]), "same_times": np.split(times[plain], cuts[0]),
             "pairs": np.split((left << 32 | right)[~plain], cuts[1]), "pair_times": np.split(times[~plain], cuts[1])}
    groups, links = np.bincount(doc, both).astype(int).tolist(), np.bincount(doc).tolist()
    start = 0
    for k, x in enumerate(kept):
        text = "".join(t.texts[order[start:marks[k]]].tolist())[:-1]
        start = marks[k]
        out["n_a"][x], out["n_b"][x], out["n_groups"][x], out["n_links"][x] = len(a_ids[k]), len(b_ids[k]), groups[k], links[k]
        out["groups_sha256"][x] = hashlib.sha256(text.encode()).hexdigest()
        for c, values in lists.items():
            out[c][x] = values[k]
    return out


def matched(docs: DataFrame, a_file, b_file) -> DataFrame:
    """Align every whole text; ``a_file`` and ``b_file`` are broadcast file contents.

    Returns row (a number of its own), doc_id, the numbers of tokens, groups and links, a
    digest of the groups, and the text's distinct links with their number: those between
    tokens of the same bytes as A ids, the others as pairs (A id << 32 | B id).
    """
    types = {f.name: f.type for f in pa.schema([
        *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("same", pa.list_(pa.int32())), ("same_times", pa.list_(pa.int32())),
        ("pairs", pa.list_(pa.int64())), ("pair_times", pa.list_(pa.int32())), ("groups_sha256", pa.string())])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = tokenizers(a_file.value, b_file.value)
        sizes = [np.array([len(x) for x in table]) for table in (t.a_bytes, t.b_bytes)]
        for batch in batches:
            texts, first, size = [], 0, 0
            for k, text in enumerate(batch.column("text")):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= CHUNK or k == batch.num_rows - 1:
                    found = matched_chunk(t, *sizes, texts)
                    part = batch.slice(first, len(texts))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row"), part.column("doc_id"), *[pa.array(found[c], x) for c, x in types.items()]], ["row", "doc_id", *types])
                    texts, first, size = [], k + 1, 0

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(run, MATCHED)


def same_counts(found: DataFrame, vocabulary: int) -> np.ndarray:
    """For each A id the documents that link it to the B token with its bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("same").flatten().to_numpy(), minlength=vocabulary)
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int32()), "n": counts[ids]})

    sums = found.select("same").mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary, np.int64)
    counts[sums["id"].to_numpy()] = sums["n"].to_numpy()
    return counts


def frequent_from(pairs: DataFrame, most: int) -> int:
    """The lowest count such that at most ``most`` pairs have it or a higher one."""
    step = F.ceil(F.log2("n") * STEPS).cast("int")
    sizes = sorted(((r.step, r.size) for r in pairs.groupBy(step.alias("step")).agg(F.count("*").alias("size")).collect()), reverse=True)
    above, cut = 0, None
    for s, size in sizes:
        above += size
        if above > most:
            return cut if cut is not None else 2 ** 62
        cut = int(np.floor(2 ** ((s - 1) / STEPS))) + 1
    return 0


def link_counts(found: DataFrame, vocabulary: int) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """In how many documents each pair of ids is linked.

    Returns the counts for tokens of the same bytes, by A id; for each A id the highest
    count of its pairs; and a table of the irregular pairs: pair, n, best (whether n is
    that highest count).
    """
    same = same_counts(found, vocabulary)
    pairs = stored(found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "align-counted")
    top = pairs.groupBy(F.shiftright("pair", 32).cast("int").alias("id")).agg(F.max("n").alias("n")).toArrow()  # a row for each A id at most
    best = same.copy()
    ids = top["id"].to_numpy()
    best[ids] = np.maximum(best[ids], top["n"].to_numpy())
    spark = found.sparkSession
    tops = spark.createDataFrame(pa.table({"id": pa.array(np.flatnonzero(best), pa.int32()), "top": best[best > 0]}))
    marked = pairs.join(F.broadcast(tops), F.shiftright("pair", 32).cast("int") == F.col("id")).select("pair", "n", (F.col("n") == F.col("top")).alias("best"))
    return same, best, stored(marked, "align-pairs")


def scored(found: DataFrame, same: np.ndarray, best: np.ndarray, pairs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Add to every row the sum of its links' counts and how many are their A id's best."""
    spark = found.sparkSession
    least = frequent_from(pairs, frequent)
    common = pairs.filter(F.col("n") >= least).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast((same, same == best, *[common[c].to_numpy() for c in ("pair", "n", "best")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, same_best, keys, counts, pair_best = known.value
        for batch in batches:
            def lists(name: str) -> tuple[np.ndarray, np.ndarray]:
                column = batch.column(name)
                return column.flatten().to_numpy(), np.repeat(np.arange(batch.num_rows), column.value_lengths().to_numpy())

            def total(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
                sums = np.zeros(batch.num_rows + 1, np.int64)
                np.cumsum(np.bincount(rows, minlength=batch.num_rows), out=sums[1:])
                return np.diff(np.concatenate([[0], np.cumsum(values)])[sums])

            (ids, row), times = lists("same"), lists("same_times")[0].astype(np.int64)
            count, top = total(row, times * same[ids]), total(row, times * same_best[ids])
            (pair, row), times = lists("pairs"), lists("pair_times")[0].astype(np.int64)
            at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
            hit = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)
            at = at[hit]
            count += total(row[hit], times[hit] * counts[at])
            top += total(row[hit], times[hit] * pair_best[at])
            ends = np.searchsorted(row[~hit], np.arange(batch.num_rows + 1)).astype(np.int32)
            rare = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[~hit])) for x in (pair, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(count), pa.array(top), *rare], ["row", "count_sum", "n_best", "rare", "rare_times"])

    sums = stored(found.select("row", "same", "same_times", "pairs", "pair_times").mapInArrow(
        run, "row long, count_sum long, n_best long, rare array<long>, rare_times array<long>"), "align-sums")
    rare = sums.select("row", F.inline(F.arrays_zip(F.col("rare").alias("pair"), F.col("rare_times").alias("times"))))
    added = rare.join(pairs.filter(F.col("n") < least), "pair").select("row", (F.col("times") * F.col("n")).alias("count_sum"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"))
    whole = sums.select("row", "count_sum", "n_best").union(added).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return found.join(whole, "row")


def aligned(docs: DataFrame, a_path: str, b_path: str, frequent: int = FREQUENT) -> DataFrame:
    """Align the tokens of two tokenizers on every whole text.

    ``a_path`` is a byte-level BPE vocabulary in JSON form, ``b_path`` a sentencepiece
    model that puts a space before each text; A encodes the text with that space.  Both
    files are read where the job is declared and broadcast.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair of ids occurs in
    as many documents as any pair of its A id), count_sum (documents of the links' pairs,
    added up), groups_sha256 (digest of the groups as text: ``a1,a2|b1;a3|b2``), and the
    text's distinct links: same and pairs with their numbers, as :func:`matched` gives
    them.  A text that is null, empty or changed by B has no tokens: zeros, empty lists
    and an empty digest.  Every row counts as a document, rows that repeat included.
    """
    context = docs.sparkSession.sparkContext
    files = []
    for path in (a_path, b_path):
        with open(path, "rb") as f:
            files.append(f.read())
    vocabulary = len(tokenizers(*files).a_bytes)
    found = stored(matched(docs, *[context.broadcast(f) for f in files]), "align-matched")
    return scored(found, *link_counts(found, vocabulary), frequent).drop("row")
