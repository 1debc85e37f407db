"""Find benchmark passages in documents by their word windows.

A window is ``n`` consecutive words of a benchmark item; an item of fewer words is one
window.  Window hashes go into a bitmap that every task holds; a document's windows are
tested against it, and the few that pass are joined to the windows themselves on their
words, so every reported hit is exact.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.columns import WORD_GAP, let, number_array, unused, words
from lendwise.workspace import materialize

WINDOW = 10
#: Up to this many benchmark windows go to every task (a few hundred bytes each); beyond it the
#: places that pass the bitmap are shuffled to them.
MAX_BROADCAST_WINDOWS = 200_000
#: Bits of the bitmap that every task holds.  With more windows than it has room for, more places
#: pass it in vain, but none is missed.
MAX_BITS = 1 << 26
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def benchmark_windows(items: DataFrame, item_col: str = "item_id", text_col: str = "text", n: int = WINDOW) -> DataFrame:
    """The distinct windows of all items: ``gram`` (words joined by blanks), ``size`` (words) and
    ``items`` (ids of the items that hold it).  Items without words have none."""
    listed = items.select(F.col(item_col).alias("item"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(n))
    grams = listed.select("item", size.alias("size"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - size + 1), lambda i: F.array_join(F.slice("w", i, size), " "))).alias("gram"))
    return grams.groupBy("gram", "size").agg(F.collect_set("item").alias("items"))


def _probe(h: Column, i: Column, size: int) -> Column:
    """A hash of every third word of a window: enough to tell which places are worth a look."""
    return F.xxhash64(*(F.get(h, i + j) for j in range(0, size, 3)))


def _word_hashes(folded: Column) -> Column:
    return F.transform(folded, lambda w: F.xxhash64(w))


def _folded_words(text: Column) -> Column:
    """The words of a text with all letters lower-cased.  The small sigma at the end of a word is the
    same as elsewhere: which one a capital becomes depends on its neighbours."""
    return F.array_remove(F.split(F.replace(F.lower(text), F.lit("\u03c2"), F.lit("\u03c3")), WORD_GAP), "")


def _bitmap(windows: DataFrame, size: int, count: int) -> tuple[Column, int]:
    """A bitmap over the probes of the ``count`` windows of one size: two bits set for each, in 128 or
    more while there is room."""
    bits = min(1 << max(6, (128 * count - 1).bit_length()), MAX_BITS)
    probe = let(_word_hashes(_folded_words(F.col("gram"))), lambda h: _probe(h, F.lit(0), size))
    places = windows.where(F.col("size") == size).select(probe.alias("p")).select(F.explode(F.array(
        F.col("p").bitwiseAND(F.lit(bits - 1)), F.shiftright("p", 32).bitwiseAND(F.lit(bits - 1)))).alias("at"))
    set_bits = places.groupBy(F.shiftright("at", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))")).alias("value"))
    cells = [0] * (bits // 64)
    for cell, value in set_bits.collect():
        cells[cell] = value
    return number_array(cells, "bigint"), bits


def _set_bit(bitmap: Column, at: Column) -> Column:
    return F.getbit(F.get(bitmap, F.shiftright(at, 6).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1


def scan(docs: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One pass over the documents: a row for each, with ``n_words`` and NULL in the other columns,
    and a row for every window found, with ``start`` (words from 0), ``size`` and ``items``."""
    windows = materialize(windows)
    counts = {r["size"]: r["count"] for r in windows.groupBy("size").count().collect()}
    small = sum(counts.values()) <= MAX_BROADCAST_WINDOWS
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Folding all letters finds a superset of the places and keeps the words' numbers; the exact
    # words decide afterwards.
    read = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), text.alias("text"),
                       _folded_words(text).alias("folded"))

    def places(h: Column, size: int) -> Column:
        last = F.size(h) - size
        bitmap, bits = _bitmap(windows, size, counts[size])
        mask = F.lit(bits - 1)
        return F.filter(F.array_compact(F.transform(F.transform(h, lambda x, i: _probe(h, i, size)), lambda p, i: F.when(
            _set_bit(bitmap, p.bitwiseAND(mask)) & _set_bit(bitmap, F.shiftright(p, 32).bitwiseAND(mask)), i))), lambda i: i <= last)

    def sized(starts: Column, size: int) -> Column:
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(size).alias("size")))

    none = F.array().cast("array<struct<start:int,size:int>>")
    found = let(_word_hashes(F.col("folded")), lambda h: F.concat(none, *(sized(places(h, size), size) for size in sorted(counts))))
    looked = read.select("id", "text_hash", "text", F.size("folded").alias("n_words"), found.alias("found"))
    grams = F.when(F.size("found") > 0, let(words(F.col("text")), lambda w: F.transform("found", lambda p: F.struct(
        p["start"].alias("start"), F.array_join(F.slice(w, p["start"] + 1, p["size"]), " ").alias("gram")))))
    itself = F.array(F.struct(F.lit(None).cast("int").alias("start"), F.lit(None).cast("string").alias("gram")))
    rows = looked.select("id", "text_hash", "n_words", F.explode(F.concat(itself, F.coalesce(grams, F.slice(itself, 1, 0)))).alias("at"))
    rows = rows.select("id", "text_hash", F.when(F.col("at.gram").isNull(), F.col("n_words")).alias("n_words"), "at.start", "at.gram")
    joined = rows.join(F.broadcast(windows) if small else windows, "gram", "left")
    return joined.where(F.col("n_words").isNotNull() | F.col("size").isNotNull()).select(
        "id", "text_hash", "n_words", "start", "size", "items")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", n: int = WINDOW) -> DataFrame:
    """Which words of each document stand inside benchmark windows.

    One row per document: its id, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``spans`` (merged word ranges, end exclusive) and ``items`` (ids found, sorted as text).
    NULL and empty texts have no words; rows equal in id and text get equal results; other
    columns are ignored.
    """
    found = scan(docs, benchmark_windows(items, item_col, item_text_col, n), id_col, text_col)
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def joined(spans: Column, s: Column) -> Column:
        last = F.get(spans, F.size(spans) - 1)
        return F.when((F.size(spans) > 0) & (s["start"] <= last["end"]), F.concat(
            F.slice(spans, 1, F.size(spans) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        ).otherwise(F.concat(spans, F.array(s)))

    place = F.when(F.col("size").isNotNull(), F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("end")))
    by_doc = found.groupBy("id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count("n_words").cast("int").alias("copies"),
        F.array_sort(F.collect_set(place)).alias("places"), F.collect_set("items").alias("items"))
    spans = by_doc.select(
        "id", "n_words", "copies", F.aggregate("places", empty, joined).alias("spans"),
        F.array_sort(F.transform(F.array_distinct(F.flatten("items")), lambda x: x.cast("string"))).alias("items"))
    # Rows equal in id and text were counted together; each gets its own row again.
    return spans.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        F.col("id").alias(id_col), "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"]).alias("n_hit"), "spans", "items")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      n: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    found = (scan(docs, benchmark_windows(items, n=n), id_col, text_col).where(F.col("size").isNotNull())
             .select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct())
    mark = unused(docs, "hit_hash")
    found = found.select(F.col("hit_id").alias(unused(docs, "hit_id")), F.col("hit_hash").alias(mark))
    same = docs[id_col].eqNullSafe(found[found.columns[0]]) & (F.xxhash64(docs[text_col]) == found[mark])
    return docs.join(found, same, "left_anti")


def without_spans(text: Column, spans: Column) -> Column:
    """A text without the words inside ``spans`` (as ``contamination`` returns them) and the
    separators before those words."""
    source = F.coalesce(text, F.lit(""))
    return let(F.split(source, _WORD), lambda gaps: F.concat(
        F.array_join(F.transform(F.regexp_extract_all(source, F.lit(f"({_WORD})"), F.lit(1)), lambda w, i: F.when(
            F.exists(spans, lambda s: (i >= s["start"]) & (i < s["end"])), F.lit("")).otherwise(F.concat(F.get(gaps, i), w))), ""),
        F.element_at(gaps, -1)))
