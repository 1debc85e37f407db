"""Find licence notices by rare words at matching places.

Licence passages are indexed by their rarest words, as the corpus uses them, with the places of
these words.  Every such word of a document votes for the places where a passage would have to
start.  Where two votes agree, the passage is laid over the text: it counts if the words in place
make up most of its weight (rare words weigh more) and its mandatory phrase stands unchanged.
The index holds so many words of a passage that no passage which counts can go without two votes.

Plain phrases are reported besides, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.licence_texts import PASSAGES
from lendwise.llm.shipping import cached, map_arrow
from lendwise.llm.wordscan import Block, Words, blocks, position_in, scan_words

#: Phrases that count by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Share of a passage's weight that must stand in place.
MIN_SHARE = 0.7


def _phrase(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return scan_words(Block(0, data, np.array([0, len(data)]))).hash


_PASSAGE_WORDS = [_phrase(text) for _, text, _ in PASSAGES]
VOCABULARY = np.unique(np.concatenate(_PASSAGE_WORDS))


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each licence word the documents that use it; word -1 counts all documents."""
    for batch in batches:
        found, rows = np.zeros(len(VOCABULARY), np.int64), 0
        for block in blocks(batch.column(0)):
            words = scan_words(block)
            at = position_in(words.hash, VOCABULARY)
            row = np.repeat(np.arange(len(block.offsets) - 1), np.diff(words.first))
            pairs = np.unique(row[at >= 0] * len(VOCABULARY) + at[at >= 0])
            found += np.bincount(pairs % len(VOCABULARY), minlength=len(VOCABULARY))
            rows += len(block.offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(found))), pa.array(np.append(rows, found))], ["word", "n"])


def word_weights(docs: DataFrame, text_col: str = "text") -> list[float]:
    """1 and the inverse document frequency over all texts, for each word of VOCABULARY."""
    counted = map_arrow(docs.select(text_col), _documents_with, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    n = {r["word"]: r["n"] for r in counted.collect()}
    return [1 + float(np.log((n.get(-1, 0) + 1) / (n.get(i, 0) + 1))) for i in range(len(VOCABULARY))]


def _places(words: Words, row: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where a phrase starts in a block; never across rows."""
    starts = np.flatnonzero(words.hash == phrase[0])
    starts = starts[starts + len(phrase) <= len(words.hash)]
    for j in range(len(phrase)):
        starts = starts[(words.hash[starts + j] == phrase[j]) & (row[starts + j] == row[starts])]
    return starts


class _Index:
    def __init__(self, weights: list[float]):
        self.weights = [np.array(weights)[position_in(words, VOCABULARY)] for words in _PASSAGE_WORDS]
        self.keys = []
        postings = []
        for number, (words, weight, (_, _, key)) in enumerate(zip(_PASSAGE_WORDS, self.weights, PASSAGES)):
            key = _phrase(key)
            first = next(i for i in range(len(words)) if np.array_equal(words[i:i + len(key)], key))
            self.keys.append(range(first, first + len(key)))
            rarest = np.argsort(-weight, kind="stable")
            # Without its heaviest word, the index still outweighs all that may be out of place.
            beyond = np.cumsum(weight[rarest]) - weight[rarest[0]] > (1 - MIN_SHARE) * weight.sum() + 1e-9
            postings += [(int(words[i]), number, int(i)) for i in rarest[:int(beyond.argmax()) + 1]]
        postings.sort()
        self.words, self.first = np.unique(np.array([p[0] for p in postings], np.uint64), return_index=True)
        self.first = np.append(self.first, len(postings))
        self.passage, self.place = (np.array([p[i] for p in postings]) for i in (1, 2))

    def candidates(self, words: Words, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, start and row wherever at least two words of the index agree.  A start may lie
        before its row, if the text begins within the passage."""
        entry = position_in(words.hash, self.words)
        at = np.flatnonzero(entry >= 0)
        times = np.diff(self.first)[entry[at]]
        posting = np.repeat(self.first[entry[at]] - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        votes = np.stack([self.passage[posting], at - self.place[posting], row[at]])
        votes = votes[:, np.lexsort(votes)]
        same = (votes[:, 1:] == votes[:, :-1]).all(axis=0)
        return tuple(votes[:, 1:][:, same & ~np.append(False, same[:-1])])

    def match(self, words: Words, row: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """For each passage found its label, the rows of a block where it counts (once for every place),
        and the share of its weight that stands in place there."""
        passages, all_starts, rows = self.candidates(words, row)
        for number in np.unique(passages).tolist():
            starts, its_row = all_starts[passages == number], rows[passages == number]
            missing, unchanged = np.zeros(len(starts)), np.ones(len(starts), bool)
            for j, (word, weight) in enumerate(zip(_PASSAGE_WORDS[number], self.weights[number])):
                at = np.clip(starts + j, 0, len(row) - 1)
                stands = (at == starts + j) & (words.hash[at] == word) & (row[at] == its_row)
                missing += ~stands * weight
                if j in self.keys[number]:
                    unchanged &= stands
            share = 1 - missing / self.weights[number].sum()
            counts = unchanged & (share >= MIN_SHARE - 1e-9)
            yield PASSAGES[number][0], its_row[counts], share[counts]


def _scanned(batches: Iterator[pa.RecordBatch], weights: Broadcast) -> Iterator[pa.RecordBatch]:
    index = cached(_Index, weights)
    phrases = [(label, _phrase(text)) for text, label in PHRASES.items()]
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = scan_words(block)
            n = len(block.offsets) - 1
            row = np.repeat(np.arange(n), np.diff(words.first))
            places, labels = [], [set() for _ in range(n)]
            for label, phrase in phrases:
                starts = _places(words, row, phrase)
                places.append(starts)
                for r in row[starts].tolist():
                    labels[r].add(label)
            found = np.sort(np.concatenate(places))
            counts = np.bincount(row[found], minlength=n)
            local = found - words.first[row[found]]
            ends = np.cumsum(counts)
            first = [int(local[e - c]) if c else None for e, c in zip(ends.tolist(), counts.tolist())]
            last = [int(local[e - 1]) if c else None for e, c in zip(ends.tolist(), counts.tolist())]
            every, score = [set(x) for x in labels], [1.0 if x else 0.0 for x in labels]
            for label, rows, shares in index.match(words, row):
                for r, share in zip(rows.tolist(), shares.tolist()):
                    every[r].add(label)
                    score[r] = max(score[r], share)
            joined = lambda sets: pa.array([",".join(sorted(x)) for x in sets], pa.string())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.row, n), pa.array(np.diff(words.first)), pa.array(counts), pa.array(first, pa.int64()),
                pa.array(last, pa.int64()), joined(labels), joined(every), pa.array(score, pa.float64())],
                ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document.

    One row per document: its id, ``n_words``, ``n_base`` (places of the plain phrases),
    ``first_word`` and ``last_word`` (their first and last place, words from 0, else NULL),
    ``base_labels``, ``labels`` (those and the passages', sorted and comma-joined) and ``score``
    (1 for a plain phrase, else the largest share of a passage's weight in place, else 0).  NULL
    and empty texts have no words; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(word_weights(docs, text_col))
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_arrow(read, lambda batches: _scanned(batches, shared), (
        f"id {read.schema['id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double")).withColumnRenamed("id", id_col)
