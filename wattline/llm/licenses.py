"""Licence notices: a trained passage classifier, confirmed by templates.

The words around each mention of licensing are turned into hashed n-grams and judged by
a logistic regression over licence families and one class for everything else.  A
prediction counts if its probability reaches the calibrated limit and the passage
shares enough words with a template of the family, above all those that no other family's
templates hold.  Passages have a bounded length, so a notice is found however long the
line around it is; one that is wrapped is read across the lines of its paragraph.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual notices of each family, and sentences that mention licences without granting one.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "EPL": (
        "This program is made available under the terms of the Eclipse Public License v. 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ),
    "Zlib": (
        "Released under the zlib License.",
        "Permission is granted to anyone to use this software for any purpose, and to alter it and redistribute it freely.",
        "SPDX-License-Identifier: Zlib",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "none": (
        "The driver must show a valid license to the officer.",
        "All rights reserved. No license is granted.",
        "The license fee is due at the end of the month.",
        "Copyright law protects works of art.",
        "She lost her license after the accident in the city.",
        "You need permission and a fishing licence for this lake.",
        "The software license agreement was terminated by the vendor.",
    ),
}
FAMILIES = tuple(TEMPLATES)
NONE = FAMILIES.index("none")
MENTION = re.compile(r"(?i)licen[cs]\w*|permission is hereby|hereby granted|redistribut|apache\.org|creative commons|public license|\bCC BY")
# A denial earlier in the sentence, such as "not released under".
DENIED = re.compile(r"(?i)(?:\b(?:not|never|no longer)|n['’]t)\s(?:[^.!?]{0,30}\s)?(?:licen[cs]ed|released|distributed|published|available|covered)\b[^.!?]*$")
WORD = re.compile(r"[A-Za-z]+|[0-9]")
PARAGRAPH = re.compile(r"[^\n]+(?:\n(?![ \t]*\n)[^\n]+)*")
# Words on either side of a mention: short notices stand out in few, long ones need many.
REACHES = (4, 10, 26)
BUCKETS, COPIES, STEPS = 4096, 60, 300
PRECISION = 0.99
SHARED = 0.6  # share of a template's words that a passage must hold


class Model(NamedTuple):
    weights: np.ndarray
    limit: float


def grams(text: str) -> list[str]:
    """Lower-case words and pairs of neighbouring words; digits are alike, so versions are too."""
    w = ["0" if x.isdigit() else x for x in WORD.findall(text.lower())]
    return w + [f"{a} {b}" for a, b in zip(w, w[1:], strict=False)]


def sparse(text: str) -> np.ndarray:
    """Hash buckets of a passage's n-grams; bucket 0 is always on."""
    return np.unique([0, *[zlib.crc32(g.encode()) % (BUCKETS - 1) + 1 for g in grams(text)]])


def chances(weights: np.ndarray, text: str) -> np.ndarray:
    at = sparse(text)
    z = weights[at].sum(axis=0) / np.sqrt(len(at))
    e = np.exp(z - z.max())
    return e / e.sum()


def train(seed: int = 11) -> Model:
    """Fit on variants of the templates and calibrate the limit on further variants.

    Variants lose words and stand among made-up filler, as notices do in running text.
    From the limit up, 99 in 100 held-out predictions that templates confirm are right.
    """
    rng = np.random.default_rng(seed)

    def variant(text: str) -> str:
        w = [x for x in text.split() if rng.random() > 0.08]
        filler = lambda: ["".join(rng.choice(list("abcdefghilmnoprstu"), 5)) for _ in range(rng.integers(0, 8))]
        return " ".join([*filler(), *w, *filler()])

    rows = [(FAMILIES.index(f), variant(t)) for f, texts in TEMPLATES.items() for t in texts for _ in range(COPIES)]
    held = np.arange(len(rows)) % 4 == 0
    x, y = np.zeros((len(rows), BUCKETS), np.float32), np.array([f for f, _ in rows])
    for row, (_, text) in zip(x, rows, strict=True):
        at = sparse(text)
        row[at] = 1 / np.sqrt(len(at))
    a, truth = x[~held], np.eye(len(FAMILIES), dtype=np.float32)[y[~held]]
    w = np.zeros((BUCKETS, len(FAMILIES)), np.float32)
    for _ in range(STEPS):
        z = a @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        w -= 20 * (a.T @ (p / p.sum(axis=1, keepdims=True) - truth) / len(a) + 1e-5 * w)
    judged = [(f, t, chances(w, t)) for (f, t), h in zip(rows, held, strict=True) if h]
    sure = sorted(((float(p.max()), best == f) for f, t, p in judged if (best := int(p.argmax())) != NONE and confirmed(t, best)), reverse=True)
    right = np.cumsum([r for _, r in sure]) / np.arange(1, len(sure) + 1)
    return Model(w, max(0.5, min(p for (p, _), share in zip(sure, right, strict=True) if share >= PRECISION)))


def marks() -> dict[int, list[tuple[set[str], set[str]]]]:
    """For each family its templates' n-grams, and those among them that no other family has."""
    has = {f: [set(grams(t)) for t in texts] for f, texts in enumerate(TEMPLATES.values()) if f != NONE}
    return {f: [(t, t - set().union(*chain.from_iterable(o for g, o in has.items() if g != f))) for t in sets] for f, sets in has.items()}


MARKS = marks()


def confirmed(passage: str, family: int) -> bool:
    """Whether the passage holds most n-grams of one of the family's templates, and most
    of those that tell the family from others."""
    have = set(grams(passage))
    return any(len(have & t) >= SHARED * len(t) and len(have & own) >= SHARED * len(own) for t, own in MARKS[family])


def passages(words: list[tuple[int, int]], mention: tuple[int, int], within: tuple[int, int]) -> list[tuple[int, int]]:
    """The passages (start, end) around a mention, one for each reach.

    They stay within the given stretch; one that gets to an end of it includes that end.
    """
    low, high = bisect_left(words, (within[0], 0)), bisect_left(words, (within[1], 0)) - 1
    first, last = bisect_right(words, (mention[0], mention[1])) - 1, bisect_left(words, (mention[1], 0)) - 1
    return list(dict.fromkeys(
        (words[first - r][0] if first - r > low else within[0], words[last + r][1] if last + r < high else within[1]) for r in REACHES))


def notices(text: str, model: Model) -> list[dict]:
    """Licence notices of a text, with their place in code points.

    A mention counts for the family of its most probable passage in its line or, if the
    line holds none, in its paragraph.  Mentions in a sentence that denies the licence
    don't count.  Overlapping passages of a family are one notice.
    """
    def judged(around: list[tuple[int, int]]) -> list[tuple[float, int, int, int]]:
        hits = []
        for s, e in around:
            p = chances(model.weights, text[s:e])
            best = int(p.argmax())
            if best != NONE and p[best] >= model.limit and confirmed(text[s:e], best):
                hits.append((float(p[best]), best, s, e))
        return hits

    found: list[dict] = []
    last: dict[int, dict] = {}  # the latest notice of each family
    for block in PARAGRAPH.finditer(text) if MENTION.search(text) else []:
        mentions = [m.span() for m in MENTION.finditer(text, *block.span())]
        words = [m.span() for m in WORD.finditer(text, *block.span())] if mentions else []
        for place in mentions:
            if DENIED.search(text[max(block.start(), place[0] - 120):place[1]]):
                continue
            line_end = text.find("\n", place[1], block.end())
            line = max(text.rfind("\n", block.start(), place[0]) + 1, block.start()), block.end() if line_end < 0 else line_end
            if hits := judged(passages(words, place, line)) or judged(passages(words, place, block.span())):
                p, best = max(hits)[:2]
                s, e = min(h[2] for h in hits if h[1] == best), max(h[3] for h in hits if h[1] == best)
                if best in last and s <= last[best]["end"]:
                    last[best].update(start=min(s, last[best]["start"]), end=max(e, last[best]["end"]), probability=max(p, last[best]["probability"]))
                else:
                    last[best] = {"family": FAMILIES[best], "start": s, "end": e, "probability": p}
                    found.append(last[best])
    return sorted(found, key=lambda n: (n["start"], n["end"]))


def scan(docs: DataFrame) -> DataFrame:
    """Licence notices of every document: doc_id and ``notices`` (family, start, end,
    probability), in the order of the text.

    A notice lies within a paragraph.  A null text counts as empty; one row per input row; other
    columns aren't read.
    """
    model = docs.sparkSession.sparkContext.broadcast(train())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("family", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "notices": pa.array([notices(t.as_py() or "", model.value) for t in batch.column("text")], kind)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, notices array<struct<family:string,start:int,end:int,probability:double>>")
