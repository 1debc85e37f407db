"""Score texts by prediction by partial matching, and by a plain word model.

The model predicts every byte from the ORDER bytes before it.  Where a context never saw the
byte, it pays for an escape and the next shorter context decides, without the bytes that the
longer one could have named (symbol exclusion).  A context escapes as often as it has seen
different bytes.  Every shorter context has seen whatever a longer one has, so what is left
after an escape depends on the longer context alone and is worked out once for each context.

The model keeps every context of the corpus.  Tasks know the probabilities of frequent byte
strings; those of all others are worked out where strings with equal endings meet, and reach
their documents through a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.columns import bucket
from lendwise.llm.shipping import map_arrow
from lendwise.llm.wordscan import LOWER, Block, blocks, position_in, scan_words
from lendwise.workspace import fresh_path

ORDER = 4
#: Bytes with their contexts that are at least as frequent as one in this many are known to every
#: task; there can't be more of them.  The probabilities of all others come through a join.
MAX_ENTRIES = 2_000_000
#: Byte strings worked out together; more only where that many share their context's last two bytes.
CHUNK = 1_000_000
#: Words at least as frequent as one in this many are known to every task; there can't be more of them.
#: The counts of all others reach their documents through a join.
MAX_FREQUENT = 3_000_000
#: Stands for the end of a text and for what lies before its start; never part of UTF-8.
EDGE = 255
#: Tokens of the word model end at these bytes only.
_IN_TOKEN = np.ones(256, bool)
_IN_TOKEN[[9, 10, 11, 12, 13, 32]] = False
#: Key of the token that ends every text.
_END = 0


def context_codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each row, and the row's end, with the ORDER bytes before it, as one number; and
    the row of each."""
    sizes = np.diff(block.offsets)
    rows = np.arange(len(sizes))
    line = np.full(len(block.data) + (ORDER + 1) * len(sizes), EDGE, np.uint8)
    row = np.repeat(rows, sizes)
    line[np.arange(len(block.data)) + (ORDER + 1) * row + ORDER] = LOWER[block.data]
    codes = np.zeros(len(line) - ORDER, np.int64)
    for j in range(ORDER + 1):
        codes = codes << 8 | line[j:len(line) - ORDER + j]
    keep = np.ones(len(codes), bool)
    ends = block.offsets[1:] + (ORDER + 1) * (rows + 1) - ORDER  # one past each row's last prediction
    for j in range(ORDER):
        keep[ends[:-1] + j] = False
    return codes[keep], np.repeat(rows, sizes + 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and of bytes in their contexts (kind 1) for each block."""
    for batch in batches:
        for block in blocks(batch.column(0), 4 << 20):
            words, n_words = np.unique(scan_words(block, _IN_TOKEN).hash, return_counts=True)
            codes, n_codes = np.unique(context_codes(block)[0], return_counts=True)
            kind = np.repeat(np.array([0, 0, 1], np.int8), [len(words), 1, len(codes)])
            yield pa.RecordBatch.from_arrays([
                pa.array(kind), pa.array(np.concatenate([words.view(np.int64), [_END], codes])),
                pa.array(np.concatenate([n_words, [len(block.offsets) - 1], n_codes]))], ["kind", "key", "n"])


class Model:
    """A trained model: for each order the sorted codes of contexts with their bytes, and their counts."""

    def __init__(self, orders: list[tuple[np.ndarray, np.ndarray]]):
        self._entries, self._contexts = [], []
        below = None
        for codes, counts in orders:
            contexts, first = np.unique(codes >> 8, return_index=True)
            total, kinds = (np.add.reduceat(x, first) if len(codes) else np.zeros(0) for x in (counts, np.ones_like(counts)))
            rest, rest_kinds = np.zeros(len(contexts)), np.zeros(len(contexts))
            if below is not None and len(codes):
                # What the next shorter context saw besides the bytes that this one has seen.
                shorter, its_codes, its_counts, its_total, its_kinds = below
                mask = (1 << 8 * len(self._entries)) - 1
                also = its_counts[position_in(codes & mask, its_codes)]
                at = position_in(contexts & (mask >> 8), shorter)
                rest = its_total[at] - np.add.reduceat(also, first)
                rest_kinds = its_kinds[at] - kinds
            with np.errstate(divide="ignore"):
                self._contexts.append((contexts, np.log10(total + kinds), np.log10(kinds), np.log10(rest + rest_kinds), np.log10(rest_kinds)))
                self._entries.append((codes, np.log10(counts)))
            below = contexts, codes, counts, total, kinds
        self._unseen = -np.log10(max(1.0, 256.0 - len(orders[0][0])))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Logarithm of each byte's probability in its context."""
        out, open_ = np.zeros(len(codes)), np.arange(len(codes))
        above = np.full(len(codes), -1)  # the longer context that escaped
        for order in range(len(self._entries) - 1, -1, -1):
            entries, log_count = self._entries[order]
            contexts, log_all, log_kinds, _, _ = self._contexts[order]
            code = codes[open_] & ((1 << 8 * (order + 1)) - 1)
            at, entry = position_in(code >> 8, contexts), position_in(code, entries)
            whole, escape = log_all[at] if len(contexts) else np.zeros(len(at)), log_kinds[at] if len(contexts) else np.zeros(len(at))
            if order + 1 < len(self._entries) and len(self._contexts[order + 1][0]):
                left, left_kinds = self._contexts[order + 1][3:]
                whole = np.where(above >= 0, left[above], whole)
                escape = np.where(above >= 0, left_kinds[above], escape)
            seen = entry >= 0
            out[open_[seen]] += log_count[entry[seen]] - whole[seen]
            # Without a context, or with nothing left after exclusion, the shorter one decides for free.
            pays = ~seen & (at >= 0) & np.isfinite(whole)
            out[open_[pays]] += escape[pays] - whole[pays]
            open_, above = open_[~seen], at[~seen]
        out[open_] += self._unseen
        return out


def _probabilities(batches: Iterator[pa.RecordBatch], shared: Broadcast, chunk: int) -> Iterator[pa.RecordBatch]:
    """Logarithms for the wanted codes (those with count 0) among all codes of the corpus, sorted by
    the last two bytes of their contexts.  All longer contexts that a code can escape to have the
    same ending; ``shared`` holds the counts of the two shortest orders."""
    def finish(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        orders, known = list(shared.value), counts > 0
        for order in range(len(orders), ORDER + 1):
            codes, which = np.unique(keys[known] & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            orders.append((codes, np.bincount(which, counts[known], len(codes))))
        wanted = np.unique(keys[~known])
        return pa.RecordBatch.from_arrays([pa.array(wanted), pa.array(Model(orders).log10(wanted))], ["key", "log"])

    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for more_keys, more_counts in _gathered(batches, chunk):
        keys, counts = np.append(keys, more_keys), np.append(counts, more_counts)
        ending = keys >> 8 & 0xFFFF
        whole = int(np.searchsorted(ending, ending[-1]))  # the last ending may go on
        if whole:
            yield finish(keys[:whole], counts[:whole])
            keys, counts = keys[whole:], counts[whole:]
    if len(keys):
        yield finish(keys, counts)


def _gathered(batches: Iterator[pa.RecordBatch], chunk: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Two columns in pieces of at least ``chunk`` rows, the last apart."""
    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= chunk:
            yield tuple(np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1))
            held, rows = [], 0
    if held:
        yield tuple(np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1))


def _lists(values: np.ndarray, row: np.ndarray, n: int) -> pa.Array:
    """Values of each row, in the order of rows, as lists."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=n))).astype(np.int32)), pa.array(values))


def _scored(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    frequent_codes, code_logs, frequent, counts = shared.value
    code_logs, logs = np.append(code_logs, 0.0), np.log10(np.append(counts, 0) + 0.5)
    for batch in batches:
        for block in blocks(batch.column(1)):
            n = len(block.offsets) - 1
            codes, row = context_codes(block)
            distinct, which = np.unique(codes, return_inverse=True)
            code_at = position_in(distinct, frequent_codes)[which]
            score = np.bincount(row, code_logs[code_at], n).astype(float)  # 0 for the rare ones, at -1
            words = scan_words(block, _IN_TOKEN)
            word_row = np.repeat(np.arange(n), np.diff(words.first))
            at = position_in(words.hash.view(np.int64), frequent)
            known = at >= 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.row, n), pa.array(np.diff(words.first) + 1), pa.array(np.bincount(word_row[known], minlength=n)),
                pa.array(np.bincount(word_row[known], logs[at[known]], n).astype(float)), pa.array(score),
                _lists(words.hash.view(np.int64)[~known], word_row[~known], n), _lists(codes[code_at < 0], row[code_at < 0], n)],
                ["id", "n_tokens", "n_known", "base", "score", "rare", "rare_codes"])


def count_corpus(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts over all texts, kept as a table: ``kind``, ``key``, ``n``."""
    path = fresh_path(docs.sparkSession, "corpus_counts")
    counted = map_arrow(docs.select(F.col(text_col)), _counted, "kind tinyint, key long, n long")
    counted.groupBy("kind", "key").agg(F.sum("n").alias("n")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _arrays(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = df.toArrow()
    keys, counts = table.column(0).to_numpy(), table.column(1).to_numpy().astype(float)
    order = np.argsort(keys)
    return keys[order], counts[order]


def _rare_codes(codes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key`` and ``log``: the logarithm of each wanted code's probability, given all counts."""
    # At most 256 and 65,536 entries.
    shortest = [_arrays(codes.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1)).alias("key")).agg(F.sum("n").alias("n")))
                for order in (0, 1)]
    shared = codes.sparkSession.sparkContext.broadcast(shortest)
    ending = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    together = codes.union(wanted.select("key", F.lit(0).cast("long"))).repartition(ending).sortWithinPartitions(ending)
    chunk = CHUNK
    return map_arrow(together, lambda batches: _probabilities(batches, shared, chunk), "key long, log double")


def score(docs: DataFrame, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with the counts of a training corpus (``count_corpus``).

    One row per document: its id, ``n_tokens`` (words and one end), ``n_known`` (tokens of the
    training texts), ``train_tokens``, ``base_score`` (base-10 logarithm under the word model with
    half a count added to every word and to one unknown word) and ``score`` (under the byte model,
    end included).  NULL counts as the empty text; rows equal in id and text get a row each; other
    columns are ignored.
    """
    words, codes = counts.where("kind = 0").select("key", "n"), counts.where("kind = 1").select("key", "n")
    totals = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    total, distinct = {r["kind"]: r["n"] for r in totals}, {r["kind"]: r["distinct"] for r in totals}
    n_all, vocabulary = total.get(0, 0), distinct.get(0, 0)
    whole = codes.groupBy(F.shiftright("key", 8).alias("context")).agg((F.sum("n") + F.count("*")).alias("whole"))
    frequent_codes = _arrays(codes.where(F.col("n") >= total.get(1, 0) / MAX_ENTRIES).join(
        whole, F.shiftright("key", 8) == F.col("context")).select("key", F.log10("n") - F.log10("whole")))
    least = n_all / MAX_FREQUENT
    frequent, frequent_counts = _arrays(words.where((F.col("n") >= least) & (F.col("key") != _END)))
    shared = docs.sparkSession.sparkContext.broadcast((*frequent_codes, frequent, frequent_counts))
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    path = fresh_path(docs.sparkSession, "text_scores")
    map_arrow(read, lambda batches: _scored(batches, shared),
              f"id {kind}, n_tokens long, n_known long, base double, score double, rare array<long>, rare_codes array<long>").withColumn(
        "row", F.xxhash64("id", "score", "base", "n_tokens", "rare", "rare_codes")).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    priced = _rare_codes(codes, scored.select(F.explode("rare_codes").alias("key")).distinct())
    gains = words.where((F.col("n") < least) & (F.col("key") != _END)).select(
        F.lit(0).alias("kind"), "key", (F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5))).alias("gain")).union(priced.select(F.lit(1), "key", "log"))
    # Rare words and byte strings only: each stands in few places, so none makes a large group.
    entries = F.concat(*(F.transform(name, lambda key: F.struct(F.lit(kind).alias("kind"), key.alias("key")))
                         for kind, name in enumerate(("rare", "rare_codes"))))
    word, gain = F.col("kind") == 0, F.col("times") * F.col("gain")
    found = (scored.dropDuplicates(["id", "row"]).select("id", "row", F.explode(entries).alias("e"))
             .groupBy("id", "row", "e.kind", "e.key").agg(F.count("*").alias("times")).join(gains, ["kind", "key"])
             .groupBy("id", "row").agg(F.sum(F.when(word, F.col("times"))).alias("more"), F.sum(F.when(word, gain)).alias("gain"),
                                       F.sum(F.when(~word, gain)).alias("code_gain")))
    ends = words.where(F.col("key") == _END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    joined = scored.alias("s").join(found.alias("f"), F.expr("s.id <=> f.id AND s.row = f.row"), "left")
    known = F.col("n_known") + F.coalesce("more", F.lit(0)) + (1 if ends else 0)
    unknown = F.size("rare") * F.log10(F.lit(0.5)) + F.log10(F.lit(ends + 0.5))
    return joined.select(
        F.col("s.id").alias(id_col), "n_tokens", known.alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base") + unknown + F.coalesce("gain", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(n_all + 0.5 * (vocabulary + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("code_gain", F.lit(0.0))).alias("score"))


def learn_and_score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all documents under a model of those outside the held-out fifth (crc32 of the id
    modulo 5 is 1)."""
    return score(docs, count_corpus(docs.where(bucket(F.col(id_col), 5) != 1), text_col), id_col, text_col)
