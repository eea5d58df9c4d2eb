"""Removal of shared lines against a plain version, on rows made up for the test."""

from collections import defaultdict

from wattline.llm.shared_lines import without_shared_lines

BANNER = "Read more stories like this one"
ROWS = [
    (1, f"One\n  {BANNER}\t\nend"), (2, f"{BANNER.upper()}\n{BANNER}\nzwei"), (3, f"{BANNER}\n{BANNER}"), (4, BANNER[:19]), (5, BANNER[:19]),
    (6, BANNER[:19]), (7, None), (8, ""), (9, "ÉCOUTEZ la radio chaque matin\na\n"), (10, "écoutez la radio chaque matin"), (11, "écoutez la radio chaque matin"),
    (12, "écoutez LA radio chaque matin\n\n"), (12, "écoutez LA radio chaque matin\n\n"), (12, "another text of the twelfth document"),
    (None, f"{BANNER}\nwithout an id"), (13, "seen twice by one document only\nseen twice by one document only"), (14, "seen twice by one document only"),
]


def expected(rows):
    key = lambda line: line.strip(" \t\n\v\f\r").translate({i: i + 32 for i in range(65, 91)})
    order = lambda i: -1 if i is None else i
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k], key=order) != i
        stay = [x for x in lines if not gone(key(x))]
        out.append((order(i), "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out)


def found(df):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped) for r in without_shared_lines(df).collect())


def test_shared_lines_stay_in_one_document(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "'x' as n_lines", "1 as key")
    want = expected(ROWS)
    assert found(df) == want
    assert sum(n for *_, n in want) == 6


def test_no_documents(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []


def test_a_text_of_very_many_lines(spark):
    text = "\n".join(f"line number {i % 30_000} of a long text" for i in range(60_000))
    df = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string")
    assert [(i, n) for i, _, _, n in found(df)] == [(0, 60_000), (1, 60_000), (2, 0)]
