"""Near-duplicate embeddings and the quality classifier on small made-up rows."""

import random

import numpy as np

from wattline.llm import classifier, embeddings


def test_embeddings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)  # several blocks from few rows
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[rng.integers(12)] + rng.normal(0, rng.choice([0, 0.1, 0.15]), 16)).tolist(), int(rng.integers(2))) for i in range(300)]
    # Rows that link with nothing.
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, rows[0][1], None), (304, [None] * 16, 0)]
    x = np.array([r[1] for r in rows[:300]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:300]])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = np.arange(300)
    for _ in range(300):
        root = np.minimum(root, np.where(near, root, 999).min(axis=1))
    want = {i: (int(near[i].sum()), int(root[i])) for i in range(300)} | {i: (0, i) for i in range(300, 305)}
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.near_duplicate_vectors(empty).collect() == []


def test_quantisation_bounds_hold_at_the_threshold():
    rng = np.random.default_rng(2)
    a = rng.standard_normal((300, 8))
    b = a + rng.normal(0, 0.2, a.shape)
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
    assert (embeddings.linked(a, b, 0.98) == (a @ b.T >= 0.98)).all()
    assert (embeddings.linked(a, b, -0.5) == (a @ b.T >= -0.5)).all()
    assert embeddings.linked(a, b[:0], 0.98).shape == (300, 0)


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(3)
    words = [a + b for a in "bcdfgklm" for b in ("an", "er", "ion", "ust", "al")]
    texts = []
    for i in range(400):
        w = [rng.choice(words) for _ in range(60)]
        texts.append((i, " ".join(w) + "." if i % 2 else "!! ".join(w).upper(), "x"))
    docs = spark.createDataFrame([*texts, (400, None, ""), (401, "", None)], "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([*[(i, i % 2) for i in range(200)], (None, 1), (7, None), (5, 1)], "doc_id long, label int")
    got = {r.doc_id: r.quality_score for r in classifier.scored(docs, classifier.train(docs, labels)).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == (i % 2 == 1) for i in range(200, 400))
    unlabelled = classifier.train(docs, labels.limit(0))
    assert {r.quality_score for r in classifier.scored(docs, unlabelled).collect()} == {0.5}
