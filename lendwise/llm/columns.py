"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of characters that separate words once A-Z is lower-cased: ASCII apart from digits and a-z.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _LOWER)))


def words(text: Column) -> Column:
    """The words of a text: runs of digits, letters a-z (after lower-casing A-Z) and
    non-ASCII characters.  NULL and empty texts have none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_GAP), "")


def bucket(column: Column, remainder_of: int) -> Column:
    """crc32 of a value's text, modulo a number: a split that does not depend on row order.
    NULL counts as the empty text."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % remainder_of


def chosen(column: Column, wanted: int, total: int, purpose: str) -> Column:
    """True for about ``wanted`` of ``total`` different values, or all if there are fewer, by a hash
    that differs for each ``purpose``."""
    return F.xxhash64(F.lit(purpose), column) <= (min(max(total, 1), wanted) << 64) // max(total, 1) - (1 << 63) - 1


def number_array(values: Iterable[float | int], kind: str) -> Column:
    """A constant array column; Spark folds it into one literal when it plans the query."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (column names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
