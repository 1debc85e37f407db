"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a word ends in exactly one token.  An automaton over the
vocabulary lists the tokens that end at each byte; the one that follows the last token of
the remaining prefix without any merge across their border is the prefix's last token.
Following these back from the end gives the ids that merging pair by pair would give.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.shipping import cached, map_arrow

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How the byte-level vocabularies split a text into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words and pairs of tokens that a process remembers, about 60 MB, and the longest of the words.
REMEMBERED, REMEMBERED_PAIRS, LONGEST = 100_000, 250_000, 50


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next
    one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _latin_split() -> re.Pattern:
    """SPLIT for texts of characters below U+0100, several times as fast."""
    low = [chr(c) for c in range(256)]
    kinds = {kind: "".join(f"\\x{ord(c):02x}" for c in low if regex.match(kind, c)) for kind in (r"\p{L}", r"\p{N}", r"\s")}
    letters, digits, blanks = kinds.values()
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{blanks}{letters}{digits}]+|[{blanks}]+(?![^{blanks}])|[{blanks}]+")


class Encoder:
    """Encodes texts with a byte-level vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        letters = _byte_letters()
        vocabulary = data["model"]["vocab"]
        self.bytes = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self._merge: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self._merge[left, right] = rank
            self._parts.setdefault(whole, (left, right, rank))
        self._size = {i: len(b) for i, b in self.bytes.items()}
        self._automaton = ahocorasick.Automaton()
        for i in vocabulary.values():
            if len(self.bytes[i]) == 1 or i in self._parts:  # others can never come out of merging
                self._automaton.add_word(self.bytes[i].decode("latin-1"), i)
        self._automaton.make_automaton()
        self._split = regex.compile(SPLIT)
        self._latin_split = _latin_split()
        self._between = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._right: dict[int, list[tuple[int, float]]] = {}
        self._left: dict[int, list[tuple[int, float]]] = {}
        self._fits: dict[int, bool] = {}
        self.ids = _Words(self)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stood at one edge of a token while it was merged, each with the rank of
        the merge that took it up."""
        edges, taken = [], math.inf
        while True:
            edges.append((token, taken))
            if token not in self._parts:
                return edges
            taken = self._parts[token][2]
            token = self._parts[token][side]

    def fits(self, first: int, second: int) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before the merges that
        take up the pieces beside it.  Of equal merges the leftmost comes first."""
        if first not in self._right:
            self._right[first] = self._edge(first, 1)
        if second not in self._left:
            self._left[second] = self._edge(second, 0)
        merge = self._merge
        return not any((x, y) in merge and merge[x, y] < until_x and merge[x, y] <= until_y
                       for x, until_x in self._right[first] for y, until_y in self._left[second])

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, without any split."""
        data = word.encode().decode("latin-1")
        known = self._fits
        if len(known) > REMEMBERED_PAIRS:
            known.clear()
        size, last = self._size, [-1] * len(data)
        for end, token in self._automaton.iter(data):
            if last[end] >= 0:
                continue
            start = end - size[token]
            if start >= 0:
                before = last[start]
                fits = known.get(before << 32 | token)
                if fits is None:
                    fits = known[before << 32 | token] = self.fits(before, token)
                if not fits:
                    continue
            last[end] = token
        ids, at = [], len(data) - 1
        while at >= 0:
            ids.append(last[at])
            at -= size[last[at]]
        return ids[::-1]

    def words(self, text: str) -> list[str]:
        """The words and special tokens of a text."""
        if self._between is None or not any(t in text for t in self.special):
            return self._pieces(text)
        return [w for i, part in enumerate(self._between.split(text)) for w in ([part] if i % 2 else self._pieces(part))]

    def _pieces(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._split.findall(text)
        return self._latin_split.findall(text)

    def encode(self, text: str) -> list[int]:
        return [int(i) for w in self.words(text) for i in self.ids[w][0].split(",")]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


class _Words(dict):
    """Words with their ids, comma-joined, and the bytes that these ids stand for."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self._encoder = encoder

    def __missing__(self, word: str) -> tuple[str, bytes]:
        special = self._encoder.special.get(word)
        ids = self._encoder.encode_word(word) if special is None else [special]
        made = (",".join(map(str, ids)), b"".join(map(self._encoder.bytes.__getitem__, ids)))
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = made
        return made


def read_definition(path: str | None = None) -> str:
    """A vocabulary file; by default TOKENIZER_FILE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _round_trip(batches: Iterator[pa.RecordBatch], definition: Broadcast, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = cached(Encoder, definition)
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            sizes, digests, texts, all_ids = [], [], [], []
            for text in part.column(1):
                made = list(map(encoder.ids.__getitem__, encoder.words(text.as_py() or "")))
                ids = ",".join([w[0] for w in made])
                sizes.append(ids.count(",") + 1 if made else 0)
                digests.append(hashlib.sha256(ids.encode()).hexdigest())
                decoded = b"".join([w[1] for w in made]).decode("utf-8", "replace")
                texts.append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_ids:
                    all_ids.append([int(i) for i in ids.split(",")] if made else [])
            columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns, names = [*columns, pa.array(all_ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    One row per document: its id, ``n_tokens``, the SHA-256 of the comma-joined ids and of the
    decoded text, and with ``with_ids`` the ids.  NULL counts as the empty text, which has no
    tokens.  Special tokens in a text keep their own ids.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {read.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_arrow(read, lambda batches: _round_trip(batches, shared, with_ids),
                     schema + ", ids array<int>" * with_ids).withColumnRenamed("id", id_col)
