"""Remove repeated passages: windows of consecutive lines that occurred before.

A window is ``size`` consecutive lines; a text of fewer lines is one window.  The first
occurrence of a window, by document id and then by position, stays; every later one covers
its lines, and covered lines go.  Overlapping windows merge, so a repeated passage of any
length of at least ``size`` lines goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.columns import let, unused
from lendwise.workspace import materialize

WINDOW = 3


def _windows(text: Column, size: int) -> Column:
    """array<struct<at, size, a, b>>: where each window starts, its lines, and two hashes of them.
    Windows of blank lines only are left out."""
    blank = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.when(
        line.rlike(r"\S"), F.struct(F.xxhash64(line).alias("a"), F.xxhash64(line, F.lit(1)).alias("b"))).otherwise(blank))

    def window(hashes: Column, i: Column, length: Column) -> Column:
        run = [F.get(hashes, i + j) for j in range(size)]  # NULL beyond the end, which hashes as nothing
        filled = [F.coalesce(h["a"] != 0, F.lit(False)) for h in run]
        some = filled[0]
        for f in filled[1:]:
            some = some | f
        return F.when(some, F.struct(i.alias("at"), length.alias("size"), F.xxhash64(length, *(h["a"] for h in run)).alias("a"),
                                     F.xxhash64(length, *(h["b"] for h in run)).alias("b")))

    return let(lines, lambda hashes: let(F.least(F.size(hashes), F.lit(size)), lambda length: F.array_compact(F.transform(
        F.sequence(F.lit(0), F.size(hashes) - length), lambda i: window(hashes, i, length)))))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """Lines to remove: ``id``, ``text_hash`` and ``covered``, a sorted array of line numbers from
    0.  Only documents that lose lines have a row."""
    # Hashed before windows become rows, so that each text is hashed once and not for every window.
    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), _windows(F.col(text_col), size).alias("all"))
    windows = materialize(hashed.select("id", "text_hash", F.explode("all").alias("w")).select("id", "text_hash", "w.*"))
    place = F.struct("id", "text_hash", "at")
    # Counted before they are joined: only windows that repeat go on, each as one row.
    repeated = materialize(windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                           .where(~F.col("first").eqNullSafe(F.col("last"))).select("a", "b", "first"))
    later = windows.join(repeated, ["a", "b"]).where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("id", "text_hash").agg(F.collect_set(F.struct("at", "size")).alias("found")).select(
        "id", "text_hash", F.array_sort(F.array_distinct(F.flatten(F.transform(
            "found", lambda w: F.sequence(w["at"], w["at"] + w["size"] - 1))))).alias("covered"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW,
                    removed_col: str | None = None) -> DataFrame:
    """All documents with their columns, texts without repeated lines.

    ``removed_col`` adds the number of lines removed.  A document whose every line goes keeps
    its row with an empty text.  NULL and blank texts stay as they are.  Rows equal in id and
    text count as one document; among documents with equal ids the order follows the text's hash.
    """
    found = repeated_lines(docs, id_col, text_col, size)
    names = {c: unused(docs, f"repeat_{c}") for c in found.columns}
    found = found.select(*(F.col(c).alias(n) for c, n in names.items()))
    covered = F.col(names["covered"])
    kept = F.when(covered.isNull(), docs[text_col]).otherwise(let(F.split(docs[text_col], "\n"), lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered), lambda i: F.get(lines, i)), "\n")))
    joined = docs.join(found, docs[id_col].eqNullSafe(found[names["id"]])
                       & (F.xxhash64(docs[text_col]) == found[names["text_hash"]]), "left")
    out = [kept.alias(c) if c == text_col else docs[c] for c in docs.columns]
    if removed_col:
        out.append(F.coalesce(F.size(covered), F.lit(0)).cast("long").alias(removed_col))
    return joined.select(*out)
