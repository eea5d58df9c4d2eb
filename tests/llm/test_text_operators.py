"""Operators on documents, checked on small made-up rows against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm import bpe, licenses, lm, minhash, mixing, pii, quality_rules, secrets
from wattline.llm.common import maybe_in

# An extra column whose name clashes with results, as callers may have.
SCHEMA = "doc_id long, text string, source string, size string"
WORDS = [a + b for a in "bcdfgklm" for b in ("an", "er", "ion", "ust", "al")]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


OPERATORS = {
    "secrets": secrets.scan,
    "redacted": secrets.redact,
    "rules": quality_rules.clean,
    "near": minhash.near_duplicates,
    "one of each": minhash.one_of_each,
    "mix": mixing.mix,
    "pii": lambda d: pii.scan(d, pii.train(d)),
    "licenses": licenses.scan,
    "lm": lambda d: lm.score(d, d),
    "bpe": lambda d: bpe.encoded(d, tokenizer_file()),
}


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("name", OPERATORS)
def test_nulls_repeats_and_empty_tables(spark, name):
    odd = [(None, None, None, None), (1, "", "a", None), (1, "", "a", None), (2, "a b", None, "y"), (3, "w " * 3000, "b", "")]
    rows = OPERATORS[name](spark.createDataFrame(odd, SCHEMA)).collect()
    if name not in ("one of each", "mix"):
        assert len(rows) == len(odd)
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_bpe_agrees_with_the_tokenizers_library(spark):
    rng = random.Random(1)
    texts = ["", "it's  we'll\n\n x", "a" * 3000, "<|endoftext|>hi <|endoftext|>", " \x85\xa0 x", "汉字 ½ é 🏳️‍🌈"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x3100)])) for _ in range(40)) for _ in range(100)]
    library = Tokenizer.from_file(tokenizer_file())
    for row in bpe.encoded(documents(spark, texts), tokenizer_file()).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_bpe_remembers_frequent_pieces_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_PIECES", 50)
    with open(tokenizer_file(), "rb") as f:
        codec = bpe.Codec(f.read())
    merged, merge = Counter(), codec.merge
    monkeypatch.setattr(codec, "merge", lambda piece: merged.update([piece]) or merge(piece))
    for i in range(500):
        codec.encode(f" often {i}")
    assert merged[b" often"] == 1
    assert len(codec.memo) + len(codec.older) <= 100


def test_secrets_of_known_formats_and_high_entropy(spark):
    # Made-up credentials.
    key = "q7Zp2LmX9vKc4TnB8wRd5YhJ3sGf"
    texts = [f"x Token: 'abcdef123' {'0123456789ab' * 2} é", f"send {key} now", "plain " + "longcompoundword" * 3, "AKIA" + "Q" * 16, "pass secret=abc"]
    found = {r.doc_id: [(secrets.KINDS[s.rank], texts[r.doc_id][s.start:s.end]) for s in r.secrets] for r in secrets.scan(documents(spark, texts)).collect()}
    assert found[0] == [("assign", "Token: 'abcdef123"), ("hex", "0123456789ab" * 2)]
    assert found[1] == [("entropy", key)]
    assert found[2] == [] and found[4] == []
    assert found[3] == [("access", "AKIA" + "Q" * 16)]
    clean = {r.doc_id: r.text for r in secrets.redact(documents(spark, texts)).collect()}
    assert clean[1] == "send [SECRET] now" and clean[2] == texts[2]


def test_masking_spans_that_overlap(spark):
    rng = random.Random(9)
    rows, want = [], {}
    for i in range(60):
        text = "".join(rng.choice("abcé🏳") for _ in range(900))
        starts = sorted(rng.randrange(890) for _ in range(rng.choice([0, 1, 5, 700])))
        spans = [(a, 0, a + rng.randrange(1, 10)) for a in starts]
        out, end = "", 0
        for a, _, b in spans:
            if a >= end:
                out += text[end:a] + "[SECRET]"
            end = max(end, b)
        rows.append((i, text, spans))
        want[i] = out + text[end:]
    df = spark.createDataFrame(rows, "i int, text string, spans array<struct<start:int,rank:int,end:int>>")
    got = df.select("i", secrets.redacted(df.text, df.spans).alias("clean")).collect()
    assert {r.i: r.clean for r in got} == want


def test_line_cleaning_counts_and_verdicts(spark):
    rng = random.Random(2)
    good = "\n".join(prose(rng, 12) + "." for _ in range(8))
    menu = "\n".join(" | ".join(rng.sample(WORDS, 12)) for _ in range(8))
    mention = prose(rng, 60) + ", then sign in. " + prose(rng, 60) + "."
    footer = good + "\nPlease sign in. All rights reserved."
    texts = [good, menu, "a b c d a b c\n\na b c", good + "\n" + menu.split("\n")[0], "short.", mention, footer]
    got = {r.doc_id: r for r in quality_rules.clean(documents(spark, texts)).collect()}
    assert [got[i].kept for i in range(7)] == [True, False, False, True, False, True, True]
    assert got[3].clean_text == got[6].clean_text == good and got[5].clean_text == mention
    for i, text in enumerate(texts):
        w = text.split()
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {k for j in range(len(w) - 2) if windows[tuple(w[j:j + 3])] > 1 for k in range(j, j + 3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again))


@pytest.mark.parametrize("menu, sentence, footer", [
    (["Startseite", "Über uns", "Kontakt"], "Der Zug fährt heute erst am späten Abend ab, weil es schneit.", ["Impressum", "Datenschutz", "Alle Rechte vorbehalten"]),
    (["Accueil", "À propos", "Nous écrire"], "Le train part ce soir, plus tard que prévu, car il neige.", ["Mentions légales", "Plan du site", "Haut de page"]),
    (["首页", "关于我们", "联系方式"], "因为下雪，火车今晚才出发。", ["隐私政策", "网站地图", "返回顶部"]),
])
def test_menus_at_the_edges_go_in_any_language(spark, menu, sentence, footer):
    rng = random.Random(18)
    body = ["Ein Titel", *[f"{prose(rng, 9)}. {sentence}" for _ in range(9)], "a b c", *[f"{prose(rng, 9)}." for _ in range(20)]]
    texts = ["\n".join([*menu, *body[1:], *footer]), "\n".join(body + footer[:2]), "\n".join(f"{w} {prose(rng, 4)}" for w in menu * 9)]
    got = {r.doc_id: r for r in quality_rules.clean(documents(spark, texts)).collect()}
    assert got[0].clean_text == "\n".join(body[1:])
    assert got[1].clean_text == texts[1]  # a title or two closing lines are no menu
    assert got[2].clean_text == texts[2]  # a list without any sentence has no edges


def test_very_long_lines_and_candidates(spark):
    rng = random.Random(7)
    joined = "-".join(rng.choice(WORDS) for _ in range(20_000))
    texts = ["## " + prose(rng, 20_000) + ".", "## a && b ** " + prose(rng, 20_000) + ".", joined + "-2024"]
    assert [r.kept_chars for r in quality_rules.clean(documents(spark, texts)).orderBy("doc_id").collect()] == [1, 0, 1]
    assert {r.doc_id: r.secrets for r in secrets.scan(documents(spark, texts)).collect()} == {0: [], 1: [], 2: []}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = [prose(rng, 80) for _ in range(20)]
    for _ in range(120):  # copies of copies, with a few words changed
        w = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 1, 2])):
            w[rng.randrange(len(w))] = "new" + rng.choice(WORDS)
        texts.append(" ".join(w))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = documents(spark, texts)
    assert {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()} == dict(enumerate(root))
    assert sorted(r.doc_id for r in minhash.one_of_each(docs.union(docs)).collect()) == sorted(set(root))


def test_sketches_of_short_near_copies_stay_close():
    rng = np.random.default_rng(12)
    for shared in (4, 8, 16):
        sets = []
        for _ in range(200):  # similarity 0.8
            hashes = rng.integers(0, 2**62, shared * 5 // 4)
            sets += [hashes, hashes[:shared]]
        bits = minhash.sketches(minhash.signatures(sets, minhash.SKETCH_BITS)).view(np.uint64)
        assert np.bitwise_count(bits[::2] ^ bits[1::2]).sum(axis=1).max() <= minhash.SKETCH_APART


def test_near_copies_that_repeat_passages_share_a_band():
    rng = np.random.default_rng(13)
    sets = []
    for _ in range(200):  # set similarity 0.8, a fifth of the shared shingles repeated in one copy
        hashes = rng.integers(0, 2**62, 100)
        sets += [hashes, np.append(hashes[:80], np.repeat(hashes[:16], 99))]
    bands = minhash.all_bands(sets)
    assert all(len(np.intersect1d(a, b)) for a, b in zip(bands[::2], bands[1::2]))
    weighted = minhash.band_keys(minhash.signatures(sets, minhash.BANDS * minhash.ROWS))
    assert all(np.isin(w, b).all() for w, b in zip(weighted, bands))


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    texts = [(i, prose(rng, rng.randrange(5, 60)), rng.choice(["a", "a", "a", "b", "c", None]), "") for i in range(3000)]
    rows = mixing.measured(spark.createDataFrame(texts, SCHEMA)).drop("row")
    cuts = {r.source: r for r in mixing.plan(rows).collect()}
    size, taken = Counter(), Counter()
    for _, text, source, _ in texts:
        size[source] += len(text.split())
    for r in mixing.mix(spark.createDataFrame(texts, SCHEMA)).collect():
        taken[r.source] += len(r.text.split())
    assert {s: r.source_size for s, r in cuts.items()} == dict(size)
    assert sum(r.target for r in cuts.values()) == pytest.approx(1.5 * sum(size.values()))
    for s, r in cuts.items():
        assert r.target <= 2 * size[s] and abs(taken[s] - r.target) <= 60
    share = {s: r.target / w for (s, r), w in zip(sorted(cuts.items(), key=lambda x: (x[0] is None, x[0])), (3, 1, 2, 3)) if r.target < 2 * size[s]}
    assert max(share.values()) == pytest.approx(min(share.values()))


def test_mix_includes_documents_at_their_intended_rates(spark):
    # 400 sources of equal size and like documents: each is one draw of the same sample.
    preferences = [0.5, 1, 1, 2, 3, 8]
    docs = spark.createDataFrame([(s * 6 + i, "a b c d", f"{s:03}", str(p)) for s in range(400) for i, p in enumerate(preferences)], SCHEMA)
    rows = mixing.measured(docs, docs["size"])
    copies = Counter()
    for r in mixing.with_copies(rows, mixing.plan(rows.drop("row"), (1,), 5 / 6)).collect():
        copies[r.row.doc_id % 6] += r.copies
    # 5 copies a source: the last document gets the most allowed, the others share 3 by preference.
    want = [3 * p / 7.5 for p in preferences[:5]] + [2]
    assert [copies[i] / 400 for i in range(6)] == pytest.approx(want, abs=0.08)


def test_mix_prefers_varied_texts(spark):
    rng = random.Random(15)
    texts = [" ".join(f"{a}{b}" for a, b in zip(prose(rng, 100).split(), prose(rng, 100).split())), "so it goes " * 33, "", None]
    got = [r.v for r in documents(spark, texts).select("doc_id", mixing.variety(mixing.F.col("text")).alias("v")).orderBy("doc_id").collect()]
    assert got[0] > 2 and got[1:] == [0.5, 0.5, 0.5]


def test_personal_data_among_very_many_matches():
    rng = random.Random(16)
    found = sorted((s, 0, s + rng.randrange(1, 30)) for s in rng.sample(range(3000), 200))
    places = pii.Places(found)
    for _ in range(2000):
        a = rng.randrange(3000)
        b = a + rng.randrange(1, 30)
        assert places.hold(a, b) == any(s <= a and b <= e for s, _, e in found)
        assert places.touch(a, b) == any(s < b and a < e for s, _, e in found)
    assert pii.spread(list(range(100)), 20) == [(i, pii.ONE // 5) for i in range(100)]
    assert pii.spread([1, 2], 20) == [(1, pii.ONE), (2, pii.ONE)] and pii.spread([], 20) == []


def test_personal_data_is_learnt_from_every_text(spark):
    # Made-up addresses. All but a few of 21,000 texts hold none.
    texts = ["so it goes"] * 20_900 + [f"write to ann{i}@mail.example.org" for i in range(100)]
    docs = documents(spark, texts).repartition(4)
    here, by_spark = pii.train(docs), pii.train(docs, few=0)
    assert here.threshold <= 1 and here.threshold == by_spark.threshold
    assert (here.asks == by_spark.asks).all() and (here.limits == by_spark.limits).all() and np.allclose(here.leaves, by_spark.leaves)


def test_disguised_addresses_match_the_plain_pattern():
    # Made-up addresses, whole and broken.
    plain = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z]{2,10})+")
    rng = random.Random(18)
    for _ in range(20_000):
        text = "".join(rng.choice(["ann", "b.c", " ", " ", "(at)", "[at]", " at ", ".", "(dot)", "[dot]", "!", "x" * 70, "a7"]) for _ in range(rng.randrange(3, 16)))
        assert pii.proposals(text) == [m.span() for m in plain.finditer(text)]


def test_personal_data_matches_the_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a.b@c.de@f.gh @x.y", "1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111 1111 1111 or 4111111111111112", "+1 (651) 555-8500, +12", "9" * 4000 + "@"]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]
    for text in texts:
        want = []
        for kind, p in enumerate(patterns[:4] if len(text) < 100 else []):
            for m in re.finditer(p, text):
                digits = re.sub("[^0-9]", "", m[0])
                if kind == 0 or kind == 1 and all(int(x) < 256 for x in m[0].split(".")) or \
                        kind == 2 and 12 <= len(digits) <= 19 and pii.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15:
                    want.append((m.start(), kind, m.end()))
        assert pii.checked(text) == sorted(want)


def test_disguised_personal_data_is_found(spark):
    # Made-up addresses and numbers.
    rng = random.Random(14)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = []
    for _ in range(400):
        w = rng.choice(WORDS)
        texts += [f"{prose(rng, 9)} {w}.{rng.randrange(10, 99)}@mail{rng.randrange(10)}.example.org {prose(rng, 9)}", f"{prose(rng, 9)} +1 {number()} {prose(rng, 9)}",
                  f"{prose(rng, 9)} look at this. Then {prose(rng, 9)} {rng.randrange(10**7, 10**9)} {prose(rng, 5)}"]
    model = pii.train(documents(spark, texts))
    hidden = ["ann.lee (at) host (dot) com", "bob(at)mail(dot)host(dot)org", "cy [at] host [dot] net", "(651) 555-8500"]
    new = [f"{prose(rng, 9)} {h} {prose(rng, 9)}" for h in hidden] + ["we look at this. Then 12345678 follows"]
    got = {r.doc_id: [new[r.doc_id][s.start:s.end] for s in r.spans] for r in pii.scan(documents(spark, new), model).collect()}
    assert got == {**{i: [h] for i, h in enumerate(hidden)}, 4: []}



def test_later_rounds_find_a_near_leader(spark):
    # Text 0 shares eight bands with every fiftieth text and at most one band with the others.
    rows = [(n, band, n) for n in range(300) for band in range(8) if n % 50 == 0 or band == n % 8]
    members = spark.createDataFrame(rows, "node long, band long, root long")
    for turn in range(1, 6):
        best = {r.a: r.b for r in minhash.nearest_leaders(members, turn).collect()}
        assert best[0] % 50 == 0


def test_leaders_reach_a_band_member_once(spark, capsys):
    members = spark.createDataFrame([(n, band, n) for n in range(40) for band in range(5)], "node long, band long, root long")
    minhash.nearest_leaders(members, 1).explain()
    assert "Generate" not in capsys.readouterr().out
    found = {r.a: r.b for r in minhash.nearest_leaders(members, 1).collect()}
    assert len(found) == 40 and all(a != b for a, b in found.items()) and len(set(found.values())) <= minhash.LEADERS


def test_compared_texts_are_shuffled_once(spark, capsys):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, "a b c d e a b c d e"), (None, "x y"), (4, None), (5, "unwanted")]
    keyed = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", minhash.node(F.col("text")))
    needed = keyed.filter("doc_id is null or doc_id in (1, 3, 4)").select("node", "doc_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table
    try:
        found = minhash.shingle_sets(keyed, needed)
        found.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # the texts, and the ids of needed ones
        assert sorted(len(r.shingles) for r in found.collect()) == [0, 1, 2, 5]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sketch_comparison_is_short_enough_to_compile(spark, capsys):
    rng = np.random.default_rng(5)
    a, b = rng.integers(-2**63, 2**63, (2, 3, minhash.SKETCH_BITS // 64))
    rows = [(i, x, y) for i, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True))] + [(3, None, b[0].tolist())]
    pairs = spark.createDataFrame(rows, "id long, a array<long>, b array<long>")
    far = pairs.select("id", minhash.apart("a", "b").alias("bits"))
    assert {r.id: r.bits for r in far.collect()} == dict(enumerate([*np.bitwise_count((a ^ b).view(np.uint64)).sum(axis=1).tolist(), None]))
    members = spark.createDataFrame([(i, i % 2, i) for i in range(4)], "node long, band long, root long")
    sketched = pairs.select(F.col("id").alias("node"), F.col("b").alias("summary"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        minhash.remaining_pairs(members, sketched, 4).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # The JVM never compiles methods of more than 8,000 bytes.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))) < 8000


def test_near_duplicates_with_short_integer_ids(spark):
    text = prose(random.Random(4), 200)
    docs = spark.createDataFrame([(5, text), (7, text + " end"), (9, "other words")], "doc_id int, text string")
    assert {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()} == {5: 5, 7: 5, 9: 9}


def test_a_filter_before_a_join_keeps_every_match(spark):
    wanted = spark.range(0, 3_000, 3).select(F.xxhash64("id"))
    rows = spark.range(100_000).filter(maybe_in(F.xxhash64("id"), wanted))
    found = {r.id for r in rows.collect()}
    assert found >= set(range(0, 3_000, 3)) and len(found) < 12_000


def test_boosted_trees_learn_and_calibrate():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 10, (4000, 3)).astype(float)  # counts, like most features of a span
    y = (x[:, 0] > 4) & (x[:, 2] < 3)
    model = pii.boost(x, y, np.arange(4000) % 4 == 0)
    new = rng.integers(0, 10, (1000, 3)).astype(float)
    chosen = pii.likelihood(model, new) >= model.threshold
    truth = (new[:, 0] > 4) & (new[:, 2] < 3)
    assert (chosen & truth).sum() >= 0.9 * truth.sum() and (chosen & truth).sum() >= 0.9 * chosen.sum()


def test_licence_notices(spark):
    texts = ["Intro text.\nLicensed under the Apache License, Version 2.0.\nMore.", "Released under the MIT License.",
             "He lost his driving license in spring.", "Licensed under CC BY-NC 4.0."]
    got = {r.doc_id: [(n.family, texts[r.doc_id][n.start:n.end]) for n in r.notices] for r in licenses.scan(documents(spark, texts)).collect()}
    assert got == {0: [("Apache", texts[0].split("\n")[1])], 1: [("MIT", texts[1])], 2: [], 3: [("CC-BY-NC", texts[3])]}


def test_licence_notices_inside_long_lines():
    rng = random.Random(8)
    model = licenses.train()
    for family, templates in licenses.TEMPLATES.items():
        for notice in templates:
            line = f"{prose(rng, 500)} {notice} {prose(rng, 500)}"
            got = licenses.notices("First line.\n" + line, model)
            assert [n["family"] for n in got] == [family] * (family != "none")
            assert all(n["start"] <= 12 + line.index(notice) and n["end"] - n["start"] < 1000 for n in got)
    both = f"{prose(rng, 90)} Released under the MIT License. {prose(rng, 20)} Licensed under CC BY 4.0. {prose(rng, 90)}"
    assert [n["family"] for n in licenses.notices(both, model)] == ["MIT", "CC-BY"]


# The usual notices, as they stand in files.
NOTICES = {
    "MIT": """The MIT License (MIT)

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.""",
    "BSD": """Copyright (c) 2020, A. Person

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.""",
    "GPL": """This file is part of Some Tool. Some Tool is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.""",
    "AGPL": """You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "LGPL": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version.""",
    "Apache": """Copyright 2020 A. Person. Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: the origin of this software must not be misrepresented.""",
    "EPL": """This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at the address below.""",
    "MPL": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, you can get one.""",
    "CC-BY-SA": """Text on this page is available under the Creative Commons Attribution-ShareAlike 3.0 International License, and more terms may apply.""",
    "CC-BY-ND": """My photographs are licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License, unless noted.""",
}


@pytest.mark.parametrize("margin", ["", "# ", " * "])
def test_usual_licence_notices_are_found_when_wrapped(margin):
    import textwrap

    model, rng = licenses.train(), random.Random(17)
    for family, notice in NOTICES.items():
        wrapped = "\n".join(margin + line for part in notice.split("\n") for line in textwrap.wrap(part, 80 - len(margin)) or [""])
        text = f"{prose(rng, 30)}.\n\n{wrapped}\n\n{prose(rng, 30)}."
        assert {n["family"] for n in licenses.notices(text, model)} == {family}


@pytest.mark.parametrize("text, families", [
    ("The MIT License (MIT)", ["MIT"]), ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA"]), ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND"]),
    ("Licensed under CC BY 3.0.", ["CC-BY"]), ("This is not released under the MIT License.", []),
    ("The code was never licensed under the Apache License, Version 2.0.", []), ("SPDX-License-Identifier: Unlicense", []),
    ("Not GPL. Released under the MIT License.", ["MIT"]), ("Licensed under the European Union Public Licence, version 1.2.", []),
    ("Released under the Artistic License.", []), ("Drivers need a valid licence from the public office.", []),
])
def test_licence_families_and_denials(text, families):
    assert [n["family"] for n in licenses.notices(text, licenses.train())] == families


def test_language_model_prefers_the_order_it_has_seen(spark):
    import math

    rng = random.Random(6)
    pairs = [("red", "apple"), ("green", "pear"), ("blue", "plum")]
    train = documents(spark, [" ".join(w for _ in range(30) for w in rng.choice(pairs)) for _ in range(300)])
    test = ["red apple green pear blue plum", "apple red pear green plum blue", "red unseen"]
    got = {r.doc_id: r for r in lm.score(documents(spark, test), train).collect()}
    assert got[0].score > got[1].score + 1 and got[0].base_score == pytest.approx(got[1].base_score)
    counts = Counter(w for r in train.collect() for w in [*r.text.split(), ""])
    total = sum(counts.values())
    want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * 8)) for w in ("red", "unseen", ""))
    assert (got[2].n_tokens, got[2].n_known, got[2].train_tokens) == (3, 2, total) and got[2].base_score == pytest.approx(want)


def test_language_model_tells_rare_words_apart_by_their_context(spark):
    rng = random.Random(10)
    pairs = [(f"first{i}", f"then{i}") for i in range(500)]
    train = documents(spark, [" ".join(w for _ in range(40) for w in rng.choice(pairs)) for _ in range(3000)])
    right = " ".join(w for p in pairs for w in p)
    wrong = " ".join(w for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1]) for w in (a, b))
    got = {r.doc_id: r for r in lm.score(documents(spark, [right, wrong]), train).collect()}
    assert got[0].base_score == pytest.approx(got[1].base_score)
    assert got[0].score > got[1].score + 100


def test_language_model_splits_texts_at_ascii_blanks_only():
    rng = random.Random(12)
    # Texts made up for the test from letters, controls and blanks of many kinds.
    signs = [*map(chr, range(0x180)), "\u3000", "\u212a", "\U0001f600", *" \n\t" * 40]
    texts = [None, "", " ", "\n\t", " a", "a ", "\x1c", "\x85 B", *("".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000))]
    words, bounds = lm.tokens(pa.array(texts))
    words = words.to_pylist()
    assert [words[a:b] for a, b in zip(bounds, bounds[1:])] == [[*(t or "").encode().lower().split(), b""] for t in texts]


def test_language_model_step_adds_up_the_errors_of_each_row():
    rng = np.random.default_rng(13)
    n, size = 5000, 4096
    nodes, chosen = rng.integers(0, 50, n), rng.integers(0, lm.WAYS, n)
    rows = np.minimum(rng.geometric(0.002, (3, n)), size) - 1  # some rows occur often, others once or never
    shares = np.log(rng.dirichlet(np.ones(lm.WAYS), 50)).astype(np.float32)
    weights, squares = (rng.random((size, lm.WAYS), np.float32) for _ in range(2))
    seen = np.ones(size)
    odds = np.exp(shares[nodes] + weights[rows].sum(0))
    error = odds / odds.sum(1, keepdims=True) - np.eye(lm.WAYS)[chosen]
    total = np.zeros((size, lm.WAYS))
    np.add.at(total, rows, error)
    grown = squares + total ** 2
    moved = weights - lm.STEP * total / np.sqrt(1 + grown)
    lm.descend(weights, squares, seen, shares, nodes, rows, chosen)
    assert np.allclose(weights, moved, atol=1e-4) and np.allclose(squares, grown, rtol=1e-3, atol=1e-4)
    assert (seen == 1 + np.bincount(rows.ravel(), minlength=size)).all()


def test_language_model_tree_gives_every_word_its_share():
    for n in (0, 1, 14, 15, 16, 17, 1000):
        counts = np.arange(n, 0, -1).astype(float)
        v = lm.Vocabulary({str(i).encode(): i for i in range(n)}, counts, int(counts.sum()) + 5, n + 2)
        ways = lm.tree(v)
        sums = [ways.shares[ways.nodes[a:b], ways.branches[a:b]].sum() for a, b in zip(ways.first, ways.first[1:])]
        whole = counts.sum() + 0.1 * n + v.rest()
        assert np.exp(sums) == pytest.approx(np.append(counts + 0.1, v.rest()) / whole, rel=1e-4)
    assert lm.Vocabulary({}, counts, 10**9, 1).rows() > 10 * lm.Vocabulary({}, counts, 10**6, 1).rows()
