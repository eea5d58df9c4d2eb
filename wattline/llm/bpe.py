"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut into pieces by the vocabulary's split pattern.  Each piece is
merged with a segment tree over the ranks of its adjacent pairs: the root names
the leftmost pair of lowest rank, a merge changes at most three leaves, and each
change climbs the tree in logarithmic time.  A piece of any length is therefore
encoded in O(n log n), and frequent pieces are looked up in a bounded memo.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = 1 << 62  # the key of a pair that can't merge
MEMO_PIECES = 300_000  # pieces in each half of the memo, about 50 MB
MEMO_LENGTH = 40


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder for one tokenizer file in JSON form."""

    def __init__(self, file: bytes) -> None:
        spec = json.loads(file)
        alphabet = byte_alphabet()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.of_byte = [0] * 256
        for char, byte in alphabet.items():
            self.of_byte[byte] = ids[char]
        self.pairs: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.pairs[ids[a] << 32 | ids[b]] = (rank, ids[a + b])
        self.bytes_of = {i: bytes(alphabet[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.pieces = regex.compile(SPLIT)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.decimal = {i: str(i) for i in self.bytes_of}
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        of_byte, pairs = self.of_byte, self.pairs
        ids = [of_byte[b] for b in piece]
        n = len(ids)
        if n < 2:
            return ids
        bits = (n - 1).bit_length()
        size, low = 1 << bits, (1 << bits) - 1
        tree = [NONE] * (2 * size)
        for i in range(n - 1):
            if p := pairs.get(ids[i] << 32 | ids[i + 1]):
                tree[size + i] = p[0] << bits | i
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (top := tree[1]) != NONE:
            i = top & low
            gone = after[i]
            ids[i] = pairs[ids[i] << 32 | ids[gone]][1]
            ids[gone] = -1
            right = after[i] = after[gone]
            left = before[i]
            changed = [(gone, NONE)]
            if right < n:
                before[right] = i
                p = pairs.get(ids[i] << 32 | ids[right])
                changed.append((i, p[0] << bits | i if p else NONE))
            else:
                changed.append((i, NONE))
            if left >= 0:
                p = pairs.get(ids[left] << 32 | ids[i])
                changed.append((left, p[0] << bits | left if p else NONE))
            for at, key in changed:
                at += size
                if tree[at] == key:
                    continue
                tree[at] = key
                while at > 1:
                    other = tree[at ^ 1]
                    at >>= 1
                    key = other if other < key else key
                    if tree[at] == key:
                        break
                    tree[at] = key
        return [x for x in ids if x >= 0]

    def piece(self, piece: str) -> bytes:
        """A piece's token ids as 32-bit integers.

        A full memo becomes the older one, whose pieces return when they occur again, so
        that frequent pieces stay.
        """
        found = self.older.get(piece) or np.array(self.merge(piece.encode()), np.int32).tobytes()
        if len(piece) <= MEMO_LENGTH:
            if len(self.memo) >= MEMO_PIECES:
                self.older, self.memo = self.memo, {}
            self.memo[piece] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        known, piece = self.memo.get, self.piece
        found: list[bytes] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                found.append(np.array([self.special[part]], np.int32).tobytes())
            else:
                found += [known(p) or piece(p) for p in self.pieces.findall(part)]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


_codecs: dict[str, Codec] = {}


def codec(file: bytes) -> Codec:
    """This process's codec for a tokenizer file; its memo lasts between tasks."""
    key = hashlib.sha256(file).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(file)
    return _codecs[key]


def encoded(docs: DataFrame, tokenizer: str, ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    ``tokenizer`` is the path of the vocabulary's JSON file, read where the job is
    declared (about 1.5 MB) and broadcast.  Returns doc_id, the token ids as an
    array (unless ``ids`` is false), their number, and SHA-256 digests of the ids
    in decimal and of the decoded text.  A null text counts as empty: no tokens.
    Repeated rows are encoded each; only doc_id and text are read.
    """
    with open(tokenizer, "rb") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(file.value)
        for batch in batches:
            packed, ids_digest, text_digest = [], [], []
            for text in batch.column("text"):
                packed.append(c.encode(text.as_py() or ""))
                found = packed[-1].tolist()
                ids_digest.append(hashlib.sha256(",".join(map(c.decimal.__getitem__, found)).encode()).hexdigest())
                text_digest.append(hashlib.sha256(c.decode(found).decode("utf-8", "replace").encode()).hexdigest())
            lengths = np.array([len(p) for p in packed], np.int64)
            arrays = {"doc_id": batch.column("doc_id")}
            if ids:
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                arrays["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *packed])))
            arrays |= {"n_tokens": pa.array(lengths), "ids_sha256": pa.array(ids_digest, pa.string()),
                       "decoded_sha256": pa.array(text_digest, pa.string())}
            yield pa.RecordBatch.from_pydict(arrays)

    schema = "doc_id long, " + "ids array<int>, " * ids + "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
