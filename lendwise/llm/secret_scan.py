"""Find credentials in texts: by fixed patterns, and by how random a string looks.

Two character Markov models, one of random strings and one of ordinary identifiers, give
every long token a log-likelihood ratio.  They learn from labelled samples that the fixed
patterns provide: values that match a pattern are random strings, other long tokens of the
same texts are identifiers.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.columns import chosen, let, number_array
from lendwise.workspace import materialize

ASSIGN = r"""(?=[PpSsTtAa])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
# The lookahead changes no match; it spares most positions the five alternatives.
#: Kinds of the fixed patterns, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
#: Documents that the two models learn from, at most; they are chosen by a hash of their id.
TRAINING_DOCUMENTS = 10_000
#: Models fitted after the first, and how many pairs the overall frequency of a character stands for.
REFITS, BACKOFF = 1, 50
#: Natural logarithm of how many times likelier the random model must make a token.
MIN_RATIO = 10.0
#: Matches whose places are added up together.
STRETCH = 64
_SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def spans_of(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as array<struct<kind, start, end, value>>, in characters.

    The texts between matches give their positions.  They are added up within stretches of matches
    and from stretch to stretch, so the work grows in proportion to the number of matches.
    """
    def ends(sizes: Column) -> Column:
        return F.aggregate(sizes, F.array().cast("array<bigint>"), lambda acc, n: F.concat(
            acc, F.array(F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0)) + n)))

    def spans(gaps: Column, found: Column) -> Column:
        stretches = F.transform(F.sequence(F.lit(0), F.size(found) - 1, F.lit(STRETCH)), lambda first: let(ends(F.transform(
            F.sequence(first, F.least(first + STRETCH, F.size(found)) - 1), lambda i: F.length(F.get(gaps, i)) + F.length(F.get(found, i)))),
            lambda stops: F.struct(first.alias("first"), stops.alias("stops"))))
        return let(stretches, lambda parts: let(ends(F.transform(parts, lambda p: F.element_at(p["stops"], -1))), lambda before: F.flatten(
            F.transform(parts, lambda p, n: let(F.coalesce(F.get(before, n - 1), F.lit(0)), lambda at: F.transform(p["stops"], lambda stop, i: let(
                F.get(found, p["first"] + i), lambda value: F.struct(
                    F.lit(kind).alias("kind"), (at + stop - F.length(value)).alias("start"), (at + stop).alias("end"), value.alias("value")))))))))

    return let(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), lambda found: F.when(F.size(found) > 0, let(
        F.split(text, pattern), lambda gaps: spans(gaps, found))).otherwise(F.array().cast(_SPAN)))


def pattern_spans(text: Column) -> Column:
    """Spans of the three fixed patterns that are long enough: assigned values of 6 characters or
    more, access keys of 20, hexadecimal runs of 24."""
    assign = F.filter(spans_of(text, ASSIGN, "assign"),
                      lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6)
    access = F.filter(spans_of(text, ACCESS, "access"), lambda s: F.length(s["value"]) >= 20)
    # A run is maximal either way; asking for its length at once spares a span for every short one.
    long_hex = spans_of(text, HEX[:-1] + "{24,}", "hex")
    return F.concat(assign, access, long_hex)


def _bigrams(token: Column) -> Column:
    """array<int>: each pair of neighbouring ASCII characters as 128 * first + second."""
    return let(F.transform(F.split(token, ""), lambda c: F.ascii(c)), lambda codes: F.transform(
        F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))), lambda c, i: F.get(codes, i) * 128 + c))


def random_string_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Log-likelihood ratio of every character pair, random over ordinary, as 128 x 128 values.

    Learned from at most about ``TRAINING_DOCUMENTS`` documents; without samples of random
    strings, every letter and digit follows any other with equal probability.  Random strings that
    no pattern labels are among the ordinary ones at first; what a model does not find clearly
    ordinary is left out of the next.
    """
    total = docs.count()
    sample = docs.where(chosen(F.coalesce(F.col(id_col).cast("string"), F.lit("")), TRAINING_DOCUMENTS, total, "secrets"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = sample.select(text.alias("text"), pattern_spans(text).alias("known"))
    value = F.regexp_extract(F.col("s.value"), ASSIGN, 2)
    secret = read.select(F.explode("known").alias("s")).select(
        F.when(F.col("s.kind") == "assign", value).otherwise(F.col("s.value")).alias("token"), F.lit(True).alias("random"))
    known = F.transform("known", lambda s: s["value"])
    ordinary = read.select(F.explode(F.regexp_extract_all("text", F.lit(r"([A-Za-z0-9+/_=-]{10,})"), F.lit(1))).alias("token"), known.alias("known")).where(
        ~F.exists("known", lambda v: F.contains(v, F.col("token")) | F.contains(F.col("token"), v))).select("token", F.lit(False).alias("random"))
    tokens = materialize(secret.unionByName(ordinary))
    model = _ratios(tokens)
    for _ in range(REFITS):
        model = _ratios(tokens.where(F.col("random") | (randomness(F.col("token"), model) < -MIN_RATIO)))
    return model


def _ratios(tokens: DataFrame) -> list[float]:
    """The logarithms for all pairs, from tokens marked as random or not."""
    pairs = tokens.select("random", F.explode(_bigrams(F.col("token"))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    letters = [c for c in range(128) if chr(c).isalnum() or chr(c) in "+/_=-"]
    probability = {}
    for kind in (True, False):
        seen = {b: sum(counts.get((kind, a * 128 + b), 0) for a in letters) for b in letters}
        total = sum(seen.values()) + 0.5 * len(letters)
        for a in letters:
            after = sum(counts.get((kind, a * 128 + b), 0) for b in letters)
            for b in letters:
                share = (seen[b] + 0.5) / total  # what follows a rare character is told by all others
                probability[kind, a, b] = (counts.get((kind, a * 128 + b), 0) + BACKOFF * share) / (after + BACKOFF)
    table = [0.0] * (128 * 128)
    for a in letters:
        for b in letters:
            table[a * 128 + b] = round(math.log(probability[True, a, b] / probability[False, a, b]), 4)
    return table


def randomness(token: Column, model: list[float]) -> Column:
    """How much likelier the random model makes a token than the identifier model (natural logarithm)."""
    ratios = number_array(model, "double")
    return F.aggregate(_bigrams(token), F.lit(0.0), lambda acc, pair: acc + F.coalesce(F.get(ratios, pair), F.lit(0.0)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """Every credential in every text.

    One row per document: its id and ``spans``, array<struct<kind, start, end, value>> by start
    and kind.  Kinds are those of the fixed patterns and ``random``: tokens of 16 characters or
    more with letters and digits that look random and touch no other span.  NULL and empty texts
    have no spans; other columns are ignored.
    """
    model = random_string_model(docs, id_col, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col), text.alias("text")).select(
        id_col, pattern_spans(F.col("text")).alias("known"), spans_of(F.col("text"), TOKEN, MODEL_KIND).alias("tokens"))
    suspicious = F.filter("tokens", lambda t: t["value"].rlike("[0-9]") & t["value"].rlike("[A-Za-z]") & ~F.exists(
        "known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])) & (randomness(t["value"], model) >= min_ratio))
    rank = F.array(*(F.lit(k) for k in (*KINDS, MODEL_KIND)))
    ordered = F.array_sort(F.transform(F.concat("known", suspicious), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))))
    return read.select(id_col, F.transform(ordered, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
