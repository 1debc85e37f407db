"""Repeatable, partition-independent train/validation splits and folds.

A loan's side and fold come from a salted SHA-256 digest of its id, so all
versions of a loan land together, the assignment does not depend on row order,
partitioning or retries, and separate salts keep folds unrelated to the split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = 13
_SCALE = float(16 ** _DIGITS)


def unit_hash(key: Column, salt: str) -> Column:
    """A uniform draw in [0, 1) fixed by ``salt`` and the key.

    The first 13 hex digits (52 bits) of ``sha256(salt || ':' || key)``, so the
    draw is exact in a double and reproducible in any SQL engine with SHA-256.
    """
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), key.cast("string")), 256)
    return F.conv(F.substring(digest, 1, _DIGITS), 16, 10).cast("double") / F.lit(_SCALE)


def split_side(key: Column, salt: str, validation_share: float) -> Column:
    """``validation`` for about ``validation_share`` of keys, ``train`` for the rest."""
    return F.when(unit_hash(key, salt) < F.lit(validation_share), F.lit("validation")).otherwise(F.lit("train"))


def fold_of(key: Column, salt: str, num_folds: int) -> Column:
    """Fold number 0..num_folds-1 of a key."""
    return F.floor(unit_hash(key, salt) * F.lit(num_folds)).cast("int")
