"""Document fingerprints from closed syncmers.

A text is a sequence of words.  Every run of ``k`` words (a k-mer) holds ``k - s + 1``
shorter runs of ``s`` words; the k-mer is kept if the one with the smallest hash is its
first or its last.  Whether a k-mer is kept depends on its own words alone, so a passage
keeps the same anchors wherever it stands, and an edit changes only the anchors that
overlap it.  The sequence is padded at both ends, so texts of one word have anchors too.
In scripts that put no blanks between words every character is a word.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.columns import let, number_array, unused

K, S = 5, 2
_GAP = r"[^\p{L}\p{M}\p{N}]+"
#: Scripts written without blanks between words: Thai to Tibetan, Myanmar, Khmer, Kana, and Han.
_UNSPACED = r"[\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"
#: Holds all of them; a single range is quicker to look for in texts that have none.
_BEYOND_LATIN = r"[\x{E00}-\x{3FFFF}]"


def anchors(text: Column, k: int = K, s: int = S) -> Column:
    """The distinct closed syncmers of a text as 32-bit hashes, in the order of their first
    occurrence.  Case and punctuation are ignored.  NULL counts as the empty text; a text
    without letters and digits has no anchors."""
    if not 1 <= s < k:
        raise ValueError("the inner length s must be at least 1 and below k")
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(lower.rlike(_BEYOND_LATIN), F.regexp_replace(lower, rf"({_UNSPACED}\p{{M}}*)", " $1 ")).otherwise(lower)
    words = F.array_remove(F.split(spaced, _GAP), "")
    pad = F.array_repeat(F.lit(0).cast("long"), k - 1)
    edge = k - s
    # Starts of the s-word runs whose hashes stand for the whole k-mer: together they cover it.
    cover = sorted({*range(s, edge, s), edge})

    def kept(x: Column, i: Column, m: Column) -> Column:
        ends, inside = F.least(x, F.get(m, i + edge)), [F.get(m, i + j) for j in range(1, edge)]
        kmer = F.hash(x, *(F.get(m, i + j) for j in cover))
        if not inside:
            return kmer
        return F.when(ends <= (F.least(*inside) if len(inside) > 1 else inside[0]), kmer)

    def selected(h: Column) -> Column:
        inner = F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + j) for j in range(1, s)))) if s > 1 else h
        return let(inner, lambda m: F.array_distinct(F.array_compact(F.transform(
            F.slice(m, 1, F.size(m) - (k - 1)), lambda x, i: kept(x, i, m)))))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashed, lambda h: F.when(F.size(h) > 0, let(F.concat(pad, h, pad), selected))
               .otherwise(F.array().cast("array<int>")))


def fingerprint(anchor_array: Column) -> Column:
    """Anchors as text, joined by blanks in their order; equal texts have equal fingerprints."""
    return F.array_join(anchor_array.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors over the mean number of anchors, from 0 to 1: about the share of text
    that two documents have in common.  Two texts without anchors are alike (1)."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def _range_number(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``value``, less one; found in two steps
    of about sqrt(len(cuts)) comparisons each."""
    step = max(1, math.isqrt(len(cuts)))
    coarse = number_array(cuts[::step], "bigint")
    block = F.size(F.filter(coarse, lambda c: c <= value)) - 1
    return let(block, lambda b: b * step + F.size(F.filter(
        F.slice(number_array(cuts, "bigint"), b * step + 1, F.lit(step)), lambda c: c <= value)) - 1)


def with_next(df: DataFrame, order_col: str, columns: dict[str, str]) -> DataFrame:
    """Each row with values of the row that follows it in ascending ``order_col`` (an integer
    column); the first row follows the last.

    ``columns`` maps a column to the name its next value gets.  Rows are dealt into ranges of
    the order column, each ordered by its own task; the first row of a range is also sent to
    the range before it, as the successor of that range's last row.  NULL in the order column
    counts as its smallest value; ties follow the listed columns.
    """
    spark = df.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = df.agg(F.min(order_col).alias("low"), F.percentile_approx(
        order_col, [i / ranges for i in range(1, ranges)], 20 * ranges).alias("cuts")).first()
    low = bounds["low"] or 0
    cuts = sorted({low, *(bounds["cuts"] or [])})
    value, range_, at = (unused(df, c) for c in ("order_value", "order_range", "order_at"))
    placed = df.withColumn(value, F.coalesce(F.col(order_col), F.lit(low)))
    placed = placed.withColumn(range_, _range_number(F.col(value), cuts))
    opens = F.col(value) == F.get(number_array(cuts, "bigint"), F.col(range_))
    home = F.struct(F.col(range_).alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col(range_) - 1, F.lit(len(cuts))).alias("range"), F.lit(True).alias("guest"))
    dealt = placed.withColumn(at, F.explode(F.when(opens, F.array(home, guest)).otherwise(F.array(home)))).select(
        *df.columns, value, F.col(f"{at}.range").alias(range_), F.col(f"{at}.guest").alias(at))
    order = Window.partitionBy(range_).orderBy(at, value, *columns)
    following = dealt.select(*df.columns, at, *(F.lead(c).over(order).alias(new) for c, new in columns.items()))
    return following.where(~F.col(at)).drop(at)


def half_replaced(text: Column, following: Column) -> Column:
    """A text whose second half (rounded down) gives way to as many characters from the start
    of another text, or to all of it."""
    n = F.length(text)
    half = F.floor(n / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), n - half), F.substring(following, F.lit(1), half))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a half-replaced copy of it, and compare each text with that
    copy and with the next document.

    One row per document: its id, ``n_chars``, the edited text's SHA-256, both fingerprints and
    the two likenesses.  NULL texts count as empty; other columns are ignored.
    """
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marked = read.withColumn("own", anchors(F.col("text")))
    paired = with_next(marked, "id", {"text": "next_text", "own": "next_own"})
    edited = paired.select("id", F.length("text").alias("n_chars"), "own", "next_own",
                           half_replaced(F.col("text"), F.col("next_text")).alias("edited"))
    both = edited.select("id", "n_chars", "own", "next_own", F.sha2(F.col("edited").cast("binary"), 256).alias("sha"),
                         anchors(F.col("edited")).alias("new"))
    return both.select(F.col("id").alias(id_col), F.col("n_chars").cast("long").alias("n_chars"),
                       F.col("sha").alias("edited_sha256"), fingerprint(F.col("own")).alias("fingerprint"),
                       fingerprint(F.col("new")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("new")).alias("near_edited"),
                       likeness(F.col("own"), F.col("next_own")).alias("near_next"))
