"""Quality classifier: similarity-weighted votes of labelled neighbours.

Texts become latent-semantic vectors: square roots of byte-trigram frequencies,
weighted by rarity and joined by how soon a text repeats itself, projected on the leading singular directions of the labelled
sample.  The sample's vectors are broadcast; each document's cosines with all of
them are computed exactly, a block of documents at a time, and the nearest ones vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.common import stored

BUCKETS = 2048  # hashed trigrams
LAGS, ECHO = 12, 3.0  # classes of distance between repeats, and their weight
LATENT = 48
SAMPLE = 4096  # labelled documents that vote, at most
NEIGHBOURS = 15
BLOCK = 512


class Model(NamedTuple):
    """Everything that scoring needs; about 2 MB whatever the corpus."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def echoes(code: np.ndarray) -> np.ndarray:
    """How soon a text repeats itself: square roots of the shares of its positions
    whose trigram pair last occurred 1, 2 to 3, 4 to 7, ... bytes before."""
    pair = (code[:-3] * np.uint32(0x27D4EB2F) + code[3:]).astype(np.uint64)
    seen = np.sort(pair << np.uint64(32) | np.arange(len(pair), dtype=np.uint64))
    lag = np.diff(seen & np.uint64(0xFFFFFFFF))[np.diff(seen >> np.uint64(32)) == 0]
    spread = np.bincount(np.minimum(np.frexp(lag.astype(np.float32))[1] - 1, LAGS - 1), minlength=LAGS)
    return np.sqrt(spread / len(code))


def frequencies(texts: list[str]) -> np.ndarray:
    """A row per text: square roots of the shares of its hashed byte trigrams, then
    its weighted :func:`echoes`."""
    out = np.zeros((len(texts), BUCKETS + LAGS), np.float32)
    for row, text in zip(out, texts, strict=True):
        b = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
        if len(b) > 2:
            code = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
            row[:BUCKETS] = np.sqrt(np.bincount(code >> np.uint32(21), minlength=BUCKETS) / len(code))
            if len(code) > 4:
                row[BUCKETS:] = ECHO * echoes(code)
    return out


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit(frequency: np.ndarray, labels: np.ndarray) -> Model:
    """Rarity weights, singular directions and vectors of the labelled sample."""
    rarity = np.log((1 + len(frequency)) / (1 + (frequency > 0).sum(axis=0))).astype(np.float32) + 1
    x = unit(frequency * rarity)
    basis = np.random.default_rng(5).standard_normal((x.shape[1], LATENT)).astype(np.float32)
    for _ in range(6):  # subspace iteration
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    return Model(rarity, basis, unit(x @ basis), labels.astype(np.float32))


def score(model: Model, texts: list[str]) -> np.ndarray:
    """Probability of label 1 for each text.

    The sample's mean label counts as a faint extra neighbour, so a text without
    any trigram gets that mean.
    """
    prior = model.labels.mean() if len(model.labels) else 0.5
    if not len(model.labels):
        return np.full(len(texts), prior)
    cosines = unit(frequencies(texts) * model.rarity @ model.directions) @ model.vectors.T
    k = min(NEIGHBOURS, cosines.shape[1])
    near = np.argpartition(cosines, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(float) ** 8
    return np.clip((weight * model.labels[near]).sum(axis=1) + 1e-6 * prior, 0, None) / (weight.sum(axis=1) + 1e-6)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on up to ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and label (0 or 1); null ids and labels are left out, and
    of repeated ids one counts.  The driver receives the sample's trigram
    frequencies, 32 MB at most.  Without any labelled text every score is 0.5.
    """
    chosen = labels.dropna(subset=["doc_id", "label"]).select("doc_id", "label").dropDuplicates(["doc_id"])
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "labelled")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            f = frequencies(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "label": batch.column("label"),
                "f": pa.array([r.tobytes() for r in f], pa.binary())})

    found = rows.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text").mapInArrow(
        vectors, "doc_id long, label int, f binary").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    f = np.frombuffer(b"".join(found["f"].to_pylist()), np.float32).reshape(-1, BUCKETS + LAGS)
    return fit(f, found["label"].to_numpy()) if len(f) else Model(*[np.zeros(0, np.float32)] * 4)


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Each input row as the struct ``row``, so that no column name can clash, and its
    ``quality_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.column("row").slice(start, BLOCK)
                scores = score(shared.value, [t or "" for t in rows.field("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([rows, pa.array(scores, pa.float64())], ["row", "quality_score"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("quality_score", T.DoubleType())]))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, to every row.

    A null text is scored as an empty one.  An input column of that name is replaced.
    """
    return with_scores(docs.drop("quality_score"), model).select("row.*", "quality_score")


def accepted(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns as they are."""
    return with_scores(docs, model).filter(F.col("quality_score") >= least).select("row.*")
