"""Group near-duplicate documents with Order MinHash and banded alignment.

The k-mers of a text are its runs of five words, each labelled with how often it occurred
before.  A sketch entry takes the two labelled k-mers with the smallest values of one hash
function and keeps them in text order, so it agrees for two texts that share both k-mers in
the same order.  Entries are joined into bands; documents that agree in a band are
candidates.  Candidates are aligned: the longest common subsequence of their k-mers, within
the band of offsets that the threshold leaves open, over the number of k-mers in either text
must reach the threshold.

Equal texts are one node.  In a band every text is first compared with a few hubs, one after
the other, which connects most groups.  Then all candidates that are not connected yet are
compared with each other.  So a large group of copies costs a comparison or two for each
member, and the classes are those that comparing all candidates would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.columns import unused
from lendwise.llm.shipping import map_arrow
from lendwise.llm.wordscan import blocks, mix, scan_words
from lendwise.workspace import fresh_path, materialize

K = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 agree in a band with probability 0.41, so all 16 miss them once in 5,000.
BANDS, ENTRIES = 16, 2
#: How many hubs the texts of one band are compared with before the pairs that are left.
ROUNDS = 4


def kmers(hashes: np.ndarray, first: np.ndarray, k: int = K) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``k`` words of every row, and where each row's runs start (one more
    entry than rows).  A row of fewer words, but not none, has one run."""
    counts = np.diff(first)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], runs)
    stop = np.repeat(first[1:], runs)
    padded = np.concatenate([hashes, np.zeros(k, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    with np.errstate(over="ignore"):
        for j in range(k):
            total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(at + j < stop, padded[at + j], np.uint64(j + 1))
        return mix(total), bounds


def _labelled(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Runs hashed together with the number of equal runs before them in their row."""
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    with np.errstate(over="ignore"):
        key = runs + row * np.uint64(0xA24BAED4963EE407)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        index = np.arange(len(ordered))
        occurrence = np.zeros(len(ordered), np.uint64)
        occurrence[order] = index - np.maximum.accumulate(np.where(new, index, 0))
        return mix(runs + occurrence * np.uint64(0x9FB21C651E98DF25))


def sketch(runs: np.ndarray, bounds: np.ndarray, bands: int = BANDS, entries: int = ENTRIES) -> np.ndarray:
    """Band hashes (rows x bands) of rows that all have at least one k-mer."""
    labelled = _labelled(runs, bounds)
    starts, place_bits = bounds[:-1], max(1, int(len(runs)).bit_length())
    places = np.arange(len(runs), dtype=np.uint64)
    low = np.uint64((1 << place_bits) - 1)
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    factors = np.random.default_rng(11).integers(1, 1 << 63, bands * entries, dtype=np.uint64) | np.uint64(1)
    out = np.zeros((len(starts), bands), np.uint64)
    with np.errstate(over="ignore"):
        for i, factor in enumerate(factors):
            value = ((labelled * factor) & ~low) | places
            least = np.minimum.reduceat(value, starts)
            value[(least & low).astype(np.int64)] = top
            second = np.minimum.reduceat(value, starts)
            second = np.where(second == top, least, second)
            a, b = least & low, second & low
            pair = mix(labelled[np.minimum(a, b).astype(np.int64)]) * np.uint64(3) + labelled[np.maximum(a, b).astype(np.int64)]
            out[:, i // entries] = mix(out[:, i // entries] * factor + pair + np.uint64(i // entries + 1))
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = scan_words(block)
            runs, bounds = kmers(words.hash, words.first)
            some = np.flatnonzero(np.diff(bounds))
            if not len(some):
                continue
            bands = sketch(runs, np.append(bounds[some], bounds[-1])).astype(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(some + block.row)), lists], ["node", "bands"])


def common_in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence of two sequences in which matched places differ by
    at most ``band``.  Bit-parallel: one addition of ``2 * band + 1`` bits for every element of ``b``."""
    head = int(np.argmin(np.append(a[:min(len(a), len(b))] == b[:min(len(a), len(b))], False)))
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    tail = int(np.argmin(np.append(a[len(a) - short:][::-1] == b[len(b) - short:][::-1], False)))
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if not len(a) or not len(b):
        return head + tail
    places: dict[int, list[int]] = {}
    for i, x in enumerate(a.tolist()):
        places.setdefault(x, []).append(i)
    width = 2 * band + 1
    full = (1 << width) - 1
    open_, low, matched = full, -band, 0  # bit i stands for place low + i; a cleared bit is a match so far
    for j, x in enumerate(b.tolist()):
        if j:
            matched += not open_ & 1
            open_ = (open_ >> 1) | (1 << (width - 1))
            low += 1
        hits = 0
        for i in places.get(x, ()):
            if 0 <= i - low < width:
                hits |= 1 << (i - low)
        if hits:
            u = open_ & hits
            open_ = ((open_ + u) | (open_ - u)) & full
    return head + tail + matched + width - open_.bit_count()


def alignment(a: np.ndarray, b: np.ndarray, least: float) -> int:
    """K-mers that two texts share in order; exact if their similarity is at least ``least``, else
    possibly too small."""
    # At that similarity at most this many k-mers are unmatched in both texts together.
    band = int((len(a) + len(b)) * (1 - least) / (1 + least)) + 1
    if abs(len(a) - len(b)) > band or np.isin(a, b, invert=True).sum() + np.isin(b, a, invert=True).sum() > band:
        return 0
    return common_in_order(a, b, band)


def _runs_of(column: pa.Array) -> Iterator[np.ndarray]:
    """The k-mers of every text of a column."""
    for block in blocks(column):
        words = scan_words(block)
        runs, bounds = kmers(words.hash, words.first)
        yield from (runs[i:j] for i, j in zip(bounds[:-1], bounds[1:]))


def _compared(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Shared k-mers and sizes for pairs of texts, a block of texts at a time."""
    for batch in batches:
        found = [(alignment(a, b, least), len(a), len(b)) for a, b in zip(_runs_of(batch.column(2)), _runs_of(batch.column(3)))]
        numbers = np.array(found, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, numbers.T.copy())], ["a", "b", "shared", "n_a", "n_b"])


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those pairs of nodes (a, b) that reach the similarity.

    A node with many partners is dealt over as many copies of its text as it has hundreds of
    partners, so no task gets them all.
    """
    pairs = materialize(pairs)
    spread = pairs.groupBy("a").agg(F.ceil(F.count("*") / 100).cast("int").alias("copies"))
    left = (texts.join(spread, texts.node == spread.a).select("a", F.col("text").alias("text_a"), "copies",
                                                              F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("part")))
    dealt = pairs.join(spread, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("copies")).cast("int")).drop("copies")
    both = (dealt.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .join(left.drop("copies"), ["a", "part"]).select("a", "b", "text_a", "text_b"))
    compared = map_arrow(both, lambda batches: _compared(batches, similarity), "a binary, b binary, shared long, n_a long, n_b long")
    enough = similarity / (1 + similarity)  # shared k-mers over all k-mers of both texts
    # Read back from files, the pairs have their true size; Spark's estimates multiply with every join
    # before a checkpoint, until planning the joins in components() takes minutes.
    path = fresh_path(pairs.sparkSession, "similar_texts")
    compared.where(F.col("shared") >= enough * (F.col("n_a") + F.col("n_b")) - 1e-9).select("a", "b").write.parquet(path)
    return pairs.sparkSession.read.parquet(path)


def _listed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every labelled k-mer of every text, with the number of k-mers in the text."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = scan_words(block)
            runs, bounds = kmers(words.hash, words.first)
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(len(sizes)), sizes)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row + block.row)), pa.array(_labelled(runs, bounds).view(np.int64)), pa.array(sizes[row])], ["node", "run", "n"])


def _unconnected(held: DataFrame, edges: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of nodes that agree in a band, that ``edges`` do not connect and that can reach
    the similarity.

    Two texts that reach it share one of the rarest k-mers of both: were there none in common among
    the first ``n - shared + 1`` of each text's ``n``, fewer than the ``shared`` k-mers that their
    sizes call for would be left.  So texts that only have a common passage make no pairs, nor do
    copies that were each changed in their own way and are too far from each other.  Texts of one
    group, however large it is, make none either: nodes outside the largest group of a k-mer are
    paired with the others.
    """
    grouped = materialize(held.join(components(edges), "node", "left").select("band", "key", "node", F.coalesce("root", "node").alias("root")))
    several = grouped.groupBy("band", "key").agg((F.min("root") != F.max("root")).alias("several")).where("several").drop("several")
    nodes = materialize(grouped.join(several, ["band", "key"]).groupBy("node").agg(F.first("root").alias("root"), F.collect_list("key").alias("keys")))
    runs = materialize(map_arrow(texts.join(nodes, "node", "left_semi").select("node", "text"), _listed_runs, "node binary, run long, n long"))
    shared = runs.groupBy("run").agg(F.count("*").alias("times")).where("times > 1")
    # K-mers that no other text has come first, but lead to no pair.
    rarest = runs.join(shared, "run").groupBy("node").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("times", "run"))).alias("runs"))
    enough = similarity / (1 + similarity)  # shared k-mers over all k-mers of both texts

    def looked_at(n: Column, other: Column) -> Column:
        """How many of a text's ``n`` k-mers are looked at for a partner that has ``other``."""
        return n - F.ceil((n + other) * enough - 1e-9) + 1

    alone = F.col("n") - F.size("runs")
    told = rarest.select("node", "n", alone.alias("alone"), F.slice("runs", 1, F.greatest(looked_at(F.col("n"), F.col("n") * similarity) - alone, F.lit(0)).cast("int"))["run"].alias("runs"))
    telling = materialize(told.select("node", "n", "alone", F.posexplode("runs").alias("at", "run")).withColumn("place", F.col("alone") + F.col("at")).drop("alone", "at").join(nodes, "node"))
    groups = telling.groupBy("run", "root").agg(F.count("*").alias("size"), F.min("n").alias("least"))
    largest = groups.groupBy("run").agg(F.max(F.struct("size", "root"))["root"].alias("largest"), F.count("*").alias("groups"), F.min("least").alias("least")).where("groups > 1")
    # The shortest text with the k-mer bounds how many k-mers have to be looked at.
    useful = F.col("place") < looked_at(F.col("n"), F.greatest(F.col("least"), F.col("n") * similarity))
    placed = materialize(telling.join(largest.drop("groups"), "run").where(useful).withColumn("outside", F.col("root") != F.col("largest")).drop("largest", "least"))
    short = F.col("place") < looked_at(F.col("n"), F.col("n"))

    def pairs(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        a, b = F.col("a.n"), F.col("b.n")
        return shorter.alias("a").join(longer.alias("b"), F.expr("a.run = b.run AND a.root != b.root AND struct(a.n, a.node) < struct(b.n, b.node)")
                                       & (F.col("a.place") < looked_at(a, b)) & (F.col("b.place") < looked_at(b, a)) & (a >= b * similarity - 1e-9)
                                       & F.arrays_overlap("a.keys", "b.keys")).select(
            F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))

    return pairs(placed.where(short & F.col("outside")), placed).unionByName(
        pairs(placed.where(short & ~F.col("outside")), placed.where("outside"))).distinct()


def links(nodes: DataFrame, similarity: float = SIMILARITY, rounds: int = ROUNDS) -> DataFrame:
    """Pairs (a, b) of distinct texts that reach the similarity, enough of them to connect all that
    any candidates connect.  ``nodes`` has ``node`` (a binary key of the text) and ``text``, and may repeat rows."""
    banded = materialize(map_arrow(nodes, _sketches, "node binary, bands array<long>").distinct()
                         .select("node", F.posexplode("bands").alias("band", "key")))
    shared = banded.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    held = materialize(banded.join(shared, ["band", "key"]))
    # The text that agrees with most others is nearest to what a group's copies were made from.
    weight = held.groupBy("node").agg(F.sum("size").alias("weight"))
    open_ = materialize(held.drop("size").join(weight, "node"))
    texts = materialize(nodes.join(weight.select("node"), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")))
    found = None
    for _ in range(rounds):
        hubs = open_.groupBy("band", "key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
        led = open_.join(hubs, ["band", "key"]).where("node != hub")
        pairs = led.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
        close = _similar(pairs, texts, similarity)
        found = close if found is None else found.unionByName(close)
        # Texts far from their hub go on among themselves, with the next hub.
        left = led.join(close, (led.hub == close.a) & (led.node == close.b), "left_anti").drop("hub")
        several = left.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1").drop("size")
        open_ = materialize(left.join(several, ["band", "key"]))
        if open_.isEmpty():
            break
    return found.unionByName(_similar(_unconnected(held, found, texts, similarity), texts, similarity))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node connected with each node of ``edges`` (a, b): columns ``node``, ``root``.

    Every node takes the smallest label among its neighbours and then that label's own label,
    until nothing changes; labels halve their distance to the root in every round.
    """
    both = materialize(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("root")))
    while True:
        seen = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("seen"))
        lower = labels.join(seen, labels.node == seen.a).select("node", "root", F.least("root", "seen").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        moved = materialize(lower.join(jump, "next", "left").select("node", "root", F.least("next", F.coalesce("beyond", "next")).alias("new")))
        changed = not moved.where("new != root").isEmpty()
        labels = moved.select("node", F.col("new").alias("root"))
        if not changed:
            return labels


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: documents connected by pairs of at least ``similarity``.

    One row per document: its id, ``class_id`` (the smallest id of its class), ``class_size`` and
    ``keep`` (true for one document of each class: the smallest id, and of rows that repeat it
    all).  Texts without words, NULL included, are each a class of their own unless their ids are
    equal.  Other columns are ignored.
    """
    key = F.unhex(F.md5(F.concat_ws("|", F.coalesce(F.col(text_col), F.lit("")))))
    has_words = F.coalesce(F.col(text_col), F.lit("")).rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")
    alone = F.unhex(F.md5(F.concat(F.lit("alone|"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))))
    keyed = docs.select(F.col(id_col).alias("id"), F.when(has_words, key).otherwise(alone).alias("node"), F.col(text_col).alias("text"))
    found = components(links(keyed.select("node", "text"), similarity))
    copies = keyed.groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("size"))
    rooted = copies.join(found, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "least", "size")
    rooted = materialize(rooted)
    classes = rooted.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("size").alias("class_size"))
    by_node = materialize(rooted.join(classes, "root").select("node", "class_id", "class_size"))
    return keyed.select("id", "node").join(by_node, "node").select(
        F.col("id").alias(id_col), "class_id", "class_size", F.col("id").eqNullSafe(F.col("class_id")).alias("keep"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, with all its columns: the one with the smallest id (NULL first).

    Rows are told apart by id and text, so of rows that share an id only the near-duplicates go, and
    of rows that repeat both one stays.
    """
    row, mark = unused(docs, "row"), unused(docs, "mark")
    marked = docs.withColumn(mark, F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    found = near_duplicate_classes(marked.select(F.struct(F.col(id_col).alias("id"), F.col(mark).alias("mark")).alias(row), text_col), row, text_col, similarity)
    gone = found.where(~F.col("keep")).select(F.col(row)["id"].alias("gone_id"), F.col(row)["mark"].alias("gone_mark")).distinct()
    left = marked.join(gone, marked[id_col].eqNullSafe(gone["gone_id"]) & (marked[mark] == gone["gone_mark"]), "left_anti")
    return left.dropDuplicates([id_col, mark]).drop(mark)
