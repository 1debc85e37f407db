"""Score toxicity with weak supervision.

Words and word beginnings that labelled toxic documents use far more often than others become
voters, next to a few patterns of style.  A generative label model treats a document's true
label as hidden: expectation maximisation estimates how often each voter fires for either
label, starting from the labelled counts, and voters that fire together given the label share
one vote.  A linear classifier learns from the resulting posterior labels and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.columns import bucket, chosen
from lendwise.llm.shipping import map_arrow
from lendwise.llm.wordscan import Block, blocks, position_in, scan_words

#: Labelled documents that the voters and models learn from, at most; chosen by a hash of their id.
LABELLED_DOCUMENTS = 30_000
#: Word voters at most, labelled toxic documents that each needs, and how much likelier it must make them.
MAX_VOTERS, MIN_DOCUMENTS, MIN_LIFT = 600, 4, 30.0
#: Toxic documents times the logarithm of that factor: rare words reach less by chance.
MIN_EVIDENCE = 25.0
#: Word beginnings that can be voters, in bytes.
PREFIXES = (4, 5, 6, 7)
#: Votes besides words: mostly capitals, many exclamation marks, many question marks, no word voter fired.
PATTERNS = 4


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of a block, and their rows."""
    words = scan_words(block)
    row = np.repeat(np.arange(len(block.offsets) - 1), np.diff(words.first))
    hashes, rows = [words.hash], [row]
    for length in PREFIXES:
        longer = words.end - words.start > length
        hashes.append((words.prefix_hash(length)[longer] ^ np.uint64(length)))
        rows.append(row[longer])
    return np.concatenate(hashes), np.concatenate(rows)


def _patterns(block: Block) -> np.ndarray:
    """Whether each text is mostly in capitals, and full of ! or ?, one column each."""
    row = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    n = len(block.offsets) - 1
    upper, lower, bang, ask = (np.bincount(row[x], minlength=n) for x in (
        (block.data >= 65) & (block.data <= 90), (block.data >= 97) & (block.data <= 122), block.data == 33, block.data == 63))
    size = np.diff(block.offsets)
    return np.stack([upper > lower, bang * 50 > size, ask * 50 > size], axis=1)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for block in blocks(batch.column(0), 8 << 20):
            terms, row = _terms(block)
            order = np.lexsort((row, terms))
            terms, row = terms[order], row[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])
            distinct, which = np.unique(terms[new], return_inverse=True)
            label = toxic[block.row + row[new]]
            yield pa.RecordBatch.from_arrays([
                pa.array(distinct.view(np.int64)), pa.array(np.bincount(which, label, len(distinct)).astype(np.int64)),
                pa.array(np.bincount(which, ~label, len(distinct)).astype(np.int64))], ["term", "toxic", "other"])


def _votes(block: Block, voters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and voters of all votes in a block, each pair once; patterns come after the words."""
    terms, row = _terms(block)
    at = position_in(terms, voters)
    width = len(voters) + PATTERNS
    silent = np.bincount(row[at >= 0], minlength=len(block.offsets) - 1) == 0
    pattern_row, pattern = np.nonzero(np.column_stack([_patterns(block), silent]))
    pairs = np.unique(np.concatenate([row[at >= 0] * width + at[at >= 0], pattern_row * width + len(voters) + pattern]))
    return pairs // width, pairs % width


def _voted(batches: Iterator[pa.RecordBatch], voters: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            row, voter = _votes(block, voters.value)
            n = len(block.offsets) - 1
            bounds = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(voter.astype(np.int32))),
                batch.column(1).slice(block.row, n)], ["votes", "toxic"])


def label_model(votes: np.ndarray, fired: np.ndarray, share: float, rounds: int = 10) -> np.ndarray:
    """Posterior probability of the positive label for each row of ``votes`` (rows x voters, 0 or 1).

    ``fired`` holds each voter's firing rates for both labels as first estimates (2 x voters),
    ``share`` the first estimate of the positive share.
    """
    rows = len(votes)
    rate, first = fired.copy(), share
    weight = np.ones(votes.shape[1])
    for step in range(rounds):
        evidence = votes * np.log(rate[1] / rate[0])  # a voter that doesn't fire abstains
        odds = np.log(share / (1 - share)) + evidence @ weight
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        # First estimates weigh as much as the rows themselves, so the hidden label keeps its meaning.
        for label, p, known in ((1, posterior, first * rows), (0, 1 - posterior, (1 - first) * rows)):
            rate[label] = np.clip((p @ votes + known * fired[label]) / (p.sum() + known), 1e-6, 1 - 1e-6)
        share = (first + float(posterior.mean())) / 2
        if step == 0:
            # Voters that mostly fire together whatever the label share one vote.
            rest = votes - np.outer(posterior, rate[1]) - np.outer(1 - posterior, rate[0])
            scale = np.maximum(votes.std(axis=0), 0.01)  # of all votes: what the label explains counts as nothing
            together = (rest.T @ rest) / rows / np.outer(scale, scale)
            np.fill_diagonal(together, 0)
            weight = 1 / (1 + np.where(together > 0.5, together, 0).sum(axis=1))
    return posterior


def linear_classifier(votes: np.ndarray, target: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps, halved where the loss would rise: one weight
    for each voter, then the intercept."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.full(x.shape[1], penalty)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - target * z).sum() + (ridge * w * w).sum() / 2)

    w = np.zeros(x.shape[1])
    now = loss(w)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        size = 1.0
        while size > 1e-4 and loss(w + size * step) > now:
            size /= 2
        w += size * step
        before, now = now, loss(w)
        if before - now < 1e-6 * max(1.0, now):
            break
    return w


def learn(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic") -> tuple[np.ndarray, np.ndarray]:
    """Voters (sorted term hashes) and weights from documents with a 0/1 label.  Without documents of
    both labels there are no word voters and every score is the share of toxic ones."""
    rows = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(toxic_col).cast("boolean").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_other:
        share = (n_toxic + 0.5) / (n_toxic + n_other + 1) if n_toxic + n_other else 0.01
        return np.zeros(0, np.uint64), np.append(np.zeros(PATTERNS), np.log(share / (1 - share)))
    terms = map_arrow(rows, _term_counts, "term long, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= MIN_DOCUMENTS)
    lift = (F.col("toxic") / n_toxic) / ((F.col("other") + 0.5) / n_other)
    best = terms.where((lift >= MIN_LIFT) & (F.col("toxic") * F.log(lift) >= MIN_EVIDENCE)).orderBy(F.desc(F.col("toxic") * F.log(lift)), "term").limit(MAX_VOTERS).collect()
    best.sort(key=lambda r: r["term"] % (1 << 64))
    voters = np.array([r["term"] % (1 << 64) for r in best], np.uint64)
    shared = labelled.sparkSession.sparkContext.broadcast(voters)
    cast = map_arrow(rows, lambda batches: _voted(batches, shared), "votes array<int>, toxic boolean").toArrow()
    lists, toxic = cast.column(0).combine_chunks(), cast.column(1).to_numpy().astype(bool)
    votes = np.zeros((len(toxic), len(voters) + PATTERNS), np.float32)
    votes[np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
    fired = np.stack([(votes[toxic == label].sum(axis=0) + 0.5) / ((toxic == label).sum() + 1) for label in (False, True)]).astype(float)
    posterior = label_model(votes, fired, n_toxic / (n_toxic + n_other))
    return voters, linear_classifier(votes.astype(float), posterior)


def _scored(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    voters, weights = model.value
    for batch in batches:
        for block in blocks(batch.column(1)):
            row, voter = _votes(block, voters)
            n = len(block.offsets) - 1
            odds = np.bincount(row, weights[voter], n) + weights[-1]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.row, n), pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))], ["id", "score"])


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each document is toxic: its id and ``score``.  NULL counts as the empty
    text, which gets the score of a text without votes; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_arrow(read, lambda batches: _scored(batches, shared),
                     f"id {read.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def learn_and_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    toxic_col: str = "toxic") -> DataFrame:
    """Scores of all documents, learned from labelled ones outside the held-out fifth (crc32 of the id
    modulo 5 is 0).  Ids with several labels count as toxic if one of them says so."""
    usable = labels.where(F.col(toxic_col).isNotNull() & (bucket(F.col(id_col), 5) != 0)).groupBy(id_col).agg(F.max(toxic_col).alias("known_toxic"))
    used = usable.where(chosen(F.col(id_col), LABELLED_DOCUMENTS, usable.count(), "labelled"))
    # About LABELLED_DOCUMENTS ids at every size, so they go to the texts and no text is shuffled.
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(used.select(F.col(id_col).alias("known_id"), "known_toxic")), F.col("known_id") == F.col("id"))
    return score(docs, learn(labelled, "text", "known_toxic"), id_col, text_col)
