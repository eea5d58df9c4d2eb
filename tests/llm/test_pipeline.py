"""The corpus pipeline on small made-up documents, odd rows included."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = [a + b for a in "bcdfgklm" for b in ("an", "er", "ion", "ust", "al")]
# Columns beyond the usual ones, named like intermediate results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality_score string, `row` int, `a.b` string, size int"
KEY = "q7Zp2LmX9vKc4TnB8wRd5YhJ3sGf"  # a made-up credential


def row(i, text, source="web"):
    return i, text, "en", source, len(text or ""), "mine", 1, "x", None


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose (even ids) and shouted junk (odd ids), all of it labelled, then special rows."""
    rng = random.Random(8)
    rows = []
    for i in range(200):
        words = [rng.choice(WORDS) for _ in range(80)]
        rows.append(row(i, "!! ".join(words).upper() if i % 2 else " ".join(words) + ".", rng.choice(["web", "books"])))
    rows += [row(200, rows[0][1]), row(201, rows[2][1] + " more"), row(202, " ".join(rng.choice(WORDS) for _ in range(80)) + f" {KEY} end.")]
    rows += [row(203, rows[4][1], None)] * 2 + [(None,) * 9, row(204, None), row(205, ""), row(206, " ".join(rng.choice(WORDS) for _ in range(30_000)) + ".")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_decides_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        assert docs.columns == columns
        known[name] = docs.collect()
    ids = {name: [r.doc_id for r in rows] for name, rows in known.items()}
    good = {*range(0, 200, 2), *range(200, 204), 206}
    assert good <= set(ids["quality classifier"]) and not set(range(1, 200, 2)) & set(ids["quality classifier"])
    assert all(r.quality_score == "mine" for r in known["quality classifier"] if r.doc_id is not None)
    assert {i for i in ids["near duplicates"] if i in good} == good - {200, 201, 203}
    assert len(ids["near duplicates"]) == len(set(ids["near duplicates"]))
    assert sorted(map(str, ids["secrets"])) == sorted(map(str, ids["near duplicates"]))
    masked = next(r for r in known["secrets"] if r.doc_id == 202)
    assert KEY not in masked.text and "[SECRET]" in masked.text and masked.n_chars == len(masked.text)
    assert set(ids["source mix"]) <= set(ids["secrets"]) and max(map(ids["source mix"].count, ids["source mix"])) <= 2


def test_run_encodes_the_mix(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    plain = [r for r in rows if r.doc_id not in (None, 202)]
    assert len(plain) > 50
    assert all(r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids and r.n_tokens == len(r.ids) for r in plain)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
