"""Mined negatives against brute force, on made-up vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattline.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, positives=5, negatives=10):
    single = {}
    for i, x, label in sorted(rows, key=lambda r: (r[0], r[2] is None, r[2] or 0, str(r[1]))):
        if label is not None and x is not None and all(c is not None and np.isfinite(c) for c in x):
            single.setdefault(i, (label, np.floor(np.array(x, np.float32).astype(float) * 256).astype(int)))
    out = []
    for i, (label, x) in single.items():
        if i % 10 == 0:
            scores = sorted((-int(x @ y), j) for j, (_, y) in single.items() if len(x) == len(y) and j != i)
            for p, positive in [s for s in scores if single[s[1]][0] == label][:positives]:
                close = [(j, -s) for s, j in scores if single[j][0] != label and 30 * -p <= 100 * -s <= 90 * -p]
                out += [(i, positive, rank, j, -p, s) for rank, (j, s) in enumerate(close[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, **options):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x"))
    return sorted(map(tuple, hn.hard_negatives(df, F.col("vec_id") % 10 == 0, **options).collect()))


@pytest.mark.parametrize("size", [3, 64, 70])
def test_same_as_brute_force_over_many_blocks(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(6, size))
    x = centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, size)) * 0.7
    rows = [(i, (v / np.linalg.norm(v)).round(2).tolist(), int(rng.integers(0, 3))) for i, v in enumerate(x)]
    found = mined(spark, rows, anchors_each=15, rows_each=90)
    assert found == brute_force(rows)
    assert len(found) > 500


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.2], 0), (3, [0.5, 0.2], 0), (3, [0.5, 0.2], 0), (4, None, 1), (5, [1.0, None], 0),
            (6, [float("nan"), 1.0], 0), (7, [float("inf"), 1.0], 0), (8, [0.5, 0.2], None), (9, [], 0), (10, [0.0, 0.0], 1), (11, [0.5], 0),
            (12, [0.6, 0.1], 2), (20, [], 0), (30, [-1.0, -0.5], 1)]
    assert mined(spark, rows) == brute_force(rows) != []
    assert mined(spark, rows + [(13, [3e38, 3e38], 0)]) == brute_force(rows)  # too long for whole-number scores
    assert mined(spark, []) == mined(spark, rows[2:3]) == []


def test_bounds_hold():
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(300, 100)) * 256).astype(int)
    batch = pa.RecordBatch.from_pydict({"id": np.arange(300), "label": ["a"] * 300, "vector": x.tolist()})
    rows = hn.Block(pa.Table.from_batches(list(hn.coded([batch]))))
    skipped = 0
    for anchor in x[:50]:
        least, greatest = hn.Anchor(anchor).bounds(rows, slice(0, 300))
        true = x @ anchor
        assert (least <= true).all() and (true <= greatest).all()
        skipped += (greatest < np.sort(true)[-10]).sum()
    assert skipped > 50 * 300 / 2  # the bounds rule most rows out
