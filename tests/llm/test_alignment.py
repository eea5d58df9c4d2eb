"""Aligned tokens against a walk over both tokenizers' tokens, one by one."""

import hashlib
from collections import Counter, defaultdict

from wattline.llm import alignment
from wattline.llm.queries import OTHER_TOKENIZER, tokenizer_path

TEXTS = [
    None, "", " ", "a", "The quick brown fox, 12345 times.", "the quick brown fox", "Straße und Größe  mit   Lücken\n\n\tund Tabs", "日本語の文章と emoji 🙂🙂",
    "a word mark ▁ that the other vocabulary reads as a space", "<|endoftext|> and <s> are plain text here", "aaaa" * 300, "the quick brown fox", "\x00 \x7f", "été",
]


def walked(t, text):
    """Token ids, groups and links of one text, or None."""
    if not text:
        return None
    a, b = t.a.encode_ordinary(" " + text), t.b.encode(text)
    if b"".join(t.a_bytes[i] for i in a) != b" " + text.encode() or b"".join(t.b_bytes[i] for i in b) != b" " + text.encode():
        return None
    links, groups = [], [([a[0]], [b[0]])]
    i = j = 0
    ends = [len(t.a_bytes[a[0]]), len(t.b_bytes[b[0]])]
    while True:
        links.append((a[i], b[j]))
        step_a, step_b = ends[0] <= ends[1], ends[1] <= ends[0]
        if step_a and i + 1 == len(a) and step_b:
            return a, b, groups, links
        if step_a and step_b:
            groups.append(([], []))
        if step_a:
            i += 1
            ends[0] += len(t.a_bytes[a[i]])
            groups[-1][0].append(a[i])
        if step_b:
            j += 1
            ends[1] += len(t.b_bytes[b[j]])
            groups[-1][1].append(b[j])


def expected(t, texts):
    found = [walked(t, text) for text in texts]
    counts = Counter(link for f in found if f for link in set(f[3]))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for f in found:
        if f is None:
            yield (0, 0, 0, 0, 0, 0, "")
        else:
            a, b, groups, links = f
            text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
            yield (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
                   hashlib.sha256(text.encode()).hexdigest())


def test_same_as_a_walk_with_and_without_rare_pairs(spark):
    paths = tokenizer_path(), tokenizer_path(OTHER_TOKENIZER)
    files = [open(p, "rb").read() for p in paths]
    t = alignment.loaded(*files)
    want = list(expected(t, TEXTS))
    assert [w[0] > 0 for w in want].count(False) == 3  # null, empty, and the text that B changes
    docs = spark.createDataFrame([(i, x, "x") for i, x in enumerate(TEXTS)], "doc_id long, text string, row string")
    for frequent in (alignment.FREQUENT, 5, 0):
        found = alignment.aligned(docs, *paths, frequent=frequent).orderBy("doc_id").collect()
        assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found] == want
    assert alignment.aligned(docs.limit(0), *paths).count() == 0


def test_frequent_pairs_are_bounded(spark):
    counts = [1] * 50 + [2] * 20 + [7] * 5 + [8, 9, 1000]
    pairs = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "pair long, n long")
    for most in (0, 1, 3, 8, 27, 28, 77, 78, 500):
        least = alignment.frequent_from(pairs, most)
        assert sum(n >= least for n in counts) <= most
    assert alignment.frequent_from(pairs, 78) <= 1
