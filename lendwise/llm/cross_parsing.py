"""Identify languages by how few phrases of known text a document takes.

Each language has a reference text and its suffix automaton.  A document is cut greedily
into the longest phrases that occur in the reference; the language that needs the fewest,
each weighted by the bits that point to a place in its reference, wins.

The automaton is laid out as a table of next states in which a missing transition leads on
from the root and is marked, so many pieces of text are parsed at once, one byte a step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.columns import bucket
from lendwise.llm.shipping import cached, map_arrow
from lendwise.llm.wordscan import IN_WORD, LOWER, Block, blocks

#: Reference text of a language, in bytes, and the most that one document gives to it, in characters.
REFERENCE_BYTES, LONGEST_SAMPLE = 60_000, 20_000
#: About how many documents of a language its reference is chosen from.
SAMPLED = 150
#: Documents are parsed in pieces of this many bytes; a phrase ends with its piece.
PIECE = 256
UNKNOWN = "und"

_SPACE, _OTHER, _PAD = 0, 1, 2

def _automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence; state 0 is the root."""
    steps: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return steps


def _table(symbols: np.ndarray, alphabet: int) -> np.ndarray:
    """next[state * alphabet + symbol] as 2 * state + (1 if a phrase ends before the symbol)."""
    steps = _automaton(symbols.tolist())
    root = np.ones(alphabet, np.int32)
    for c, target in steps[0].items():
        root[c] = 2 * target + 1
    table = np.tile(root, (len(steps), 1))
    table[0] &= ~1  # the first phrase starts at the root without ending another
    for state, targets in enumerate(steps):
        table[state, list(targets)] = [2 * t for t in targets.values()]
        table[state, _PAD] = 2 * state
    return table.ravel()


def _parsers(references: dict[str, bytes]) -> tuple[np.ndarray, list[tuple[str, np.ndarray, float]]]:
    """The symbol of every byte, and for each language its table and the bits of a phrase."""
    texts = {k: LOWER[np.frombuffer(v, np.uint8)] for k, v in references.items()}
    used = np.unique(np.concatenate([*texts.values(), np.zeros(0, np.uint8)]))
    used = used[IN_WORD[used] & ~((used >= 48) & (used < 58))]
    symbol = np.full(256, _OTHER, np.uint8)
    symbol[~IN_WORD] = symbol[48:58] = _SPACE
    symbol[used] = np.arange(3, 3 + len(used))
    return symbol[LOWER], [(k, _table(symbol[v], 3 + len(used)), math.log2(len(v) + 2)) for k, v in sorted(texts.items())]


def _pieces(block: Block, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block's symbols as PIECE rows, one column for each piece, and the row of each piece."""
    sizes = np.diff(block.offsets)
    count = -(-sizes // PIECE)
    row = np.repeat(np.arange(len(sizes)), count)
    first = np.concatenate([[0], np.cumsum(count)])
    grid = np.full(first[-1] * PIECE, _PAD, np.uint8)
    grid[np.arange(len(block.data)) + np.repeat(first[:-1] * PIECE - block.offsets[:-1], sizes)] = symbol[block.data]
    return np.ascontiguousarray(grid.reshape(-1, PIECE).T), row


def phrase_bits(block: Block, symbol: np.ndarray, parsers: list[tuple[str, np.ndarray, float]]) -> np.ndarray:
    """Bits that each row of a block takes in each language."""
    grid, row = _pieces(block, symbol)
    alphabet = int(symbol.max()) + 1
    bits = np.zeros((len(block.offsets) - 1, len(parsers)))
    for i, (_, table, phrase) in enumerate(parsers):
        width = max(alphabet, 3)
        state = np.zeros(grid.shape[1], np.int32)
        phrases = np.ones(grid.shape[1], np.int32)
        for symbols in grid:
            state = table[(state >> 1) * width + symbols]
            phrases += state & 1
        bits[:, i] = np.bincount(row, phrases, len(bits)) * phrase
    return bits


def _identified(batches: Iterator[pa.RecordBatch], references: Broadcast) -> Iterator[pa.RecordBatch]:
    symbol, parsers = cached(_parsers, references)
    names = np.array([name for name, _, _ in parsers], object)
    for batch in batches:
        for block in blocks(batch.column(1)):
            bits = phrase_bits(block, symbol, parsers)
            best = bits.argmin(axis=1)
            with np.errstate(under="ignore"):
                share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            rows = batch.slice(block.row, len(bits))
            known = rows.column(2).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(np.where(known, names[best], UNKNOWN), pa.string()),
                pa.array(np.where(known, share, 0.0))], ["id", "lang", "score"])


def highest_chosen(n: int) -> int:
    """The 64-bit hash up to which about SAMPLED of ``n`` documents lie, or all if there are fewer."""
    return (min(n, SAMPLED) << 64) // n - (1 << 63) - 1


def reference_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """About REFERENCE_BYTES of text for each language, from documents chosen by a hash of their id.
    Long documents give a piece from their middle."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return {}
    part = F.xxhash64(F.lit("reference"), F.col(id_col))
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col(lang_col) == lang) & (part <= highest_chosen(n)))
    before = F.greatest(F.lit(0), F.length(text_col) - LONGEST_SAMPLE) / 2
    pieces = known.where(chosen).select(lang_col, F.substring(text_col, before.cast("int") + 1, F.lit(LONGEST_SAMPLE)).alias("piece"), part.alias("part"))
    texts: dict[str, bytes] = {}
    for lang, text in pieces.orderBy("part", "piece").select(lang_col, "piece").collect():
        so_far = texts.get(lang, b"")
        if len(so_far) < REFERENCE_BYTES:
            texts[lang] = so_far + text.encode() + b" "
    return texts


def identify(docs: DataFrame, references: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every document: its id, ``lang_pred`` and ``score``, the share of the winner
    if every language has the probability its bits stand for.

    ``und`` with score 0 for texts that are NULL or have no letter, or if no language is known.
    Ties go to the first language by name.  Other columns are ignored.
    """
    text = F.col(text_col)
    read = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not references:
        return read.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(references)
    kind = read.schema["id"].dataType.simpleString()
    return map_arrow(read, lambda batches: _identified(batches, shared), f"id {kind}, lang string, score double").select(
        F.col("id").alias(id_col), F.col("lang").alias("lang_pred"), "score")


def learn_and_identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Languages of all documents, learned from those of them outside the held-out quarter
    (crc32 of the id modulo 4 is 2)."""
    return identify(docs, reference_texts(docs.where(bucket(F.col(id_col), 4) != 2), id_col, text_col, lang_col), id_col, text_col)
