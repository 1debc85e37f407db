"""Cut measures into ranges across which the outcome's rate steadily rises or falls."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.operators.ranking import weights_before

#: Cells of equal size that ranges are put together from.
CELLS = 20


def information(n: int, y: int, all_n: int, all_y: int) -> float:
    """What one range adds to the information value; both outcomes are smoothed by half a row."""
    with_y = (y + 0.5) / (all_y + 1)
    with_n = (n - y + 0.5) / (all_n - all_y + 1)
    return (with_y - with_n) * math.log(with_y / with_n)


def steady_ranges(cells: Sequence[tuple[int, int]]) -> tuple[float, list[int]]:
    """The ranges of highest information value whose rates strictly rise, or strictly fall.

    ``cells`` has rows and true outcomes in ascending order of the measure.  Returns the value and
    where each range ends (exclusive).  For every possible last range the best ranges before it are
    looked up, so the work grows with the cube of the number of cells.
    """
    all_n, all_y = (sum(cell[i] for cell in cells) for i in (0, 1))
    totals = {(i, j): tuple(sum(cell[k] for cell in cells[i:j]) for k in (0, 1)) for i in range(len(cells)) for j in range(i + 1, len(cells) + 1)}
    found = []
    for sign in (1, -1):
        best: dict[tuple[int, int], tuple[float, list[int]]] = {}
        for j in range(1, len(cells) + 1):
            for i in range(j):
                n, y = totals[i, j]
                before = [best[h, i] for h in range(i) if sign * (y * totals[h, i][0] - totals[h, i][1] * n) > 0 and (h, i) in best]
                if i and not before:
                    continue
                value, ends = max(before) if i else (0.0, [])
                best[i, j] = value + information(n, y, all_n, all_y), [*ends, j]
        found += [best[i, len(cells)] for i in range(len(cells)) if (i, len(cells)) in best]
    return max(found)


def steady_bins(df: DataFrame, measures: Sequence[str], outcome: Column) -> DataFrame:
    """For each measure its ranges, with rows, true outcomes and rate, and the information value.

    Ranges end at the values at every twentieth of the sorted values, so equal values stay together.
    Only the counts of these cells go to the driver.  NULLs are left out; a measure without values
    has no row.
    """
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in measures)))
    counts = (df.select(outcome.cast("long").alias("y"), each.alias("m")).select("m.*", "y").where("value IS NOT NULL")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")))
    ranked = weights_before(counts, ["column_name"], "value", ["n"])
    cell = F.least(F.floor(F.col("n_before") * CELLS / F.col("n_group")), F.lit(CELLS - 1))
    cells = ranked.groupBy("column_name", cell.alias("cell")).agg(F.sum("n").alias("n"), F.sum("y").alias("y"), F.max("value").alias("high"))
    by_measure: dict[str, list] = {}
    for row in cells.orderBy("column_name", "cell").collect():
        by_measure.setdefault(row["column_name"], []).append(row)
    rows = []
    for name, own in by_measure.items():
        value, ends = steady_ranges([(r["n"], r["y"]) for r in own])
        for number, (start, end) in enumerate(zip([0, *ends], ends), 1):
            n, y = (sum(r[c] for r in own[start:end]) for c in ("n", "y"))
            rows.append((name, number, own[start - 1]["high"] if start else None, own[end - 1]["high"] if end < len(own) else None, n, y, y / n, value))
    kind = cells.schema["high"].dataType.simpleString()
    return df.sparkSession.createDataFrame(rows, f"column_name string, bin int, low {kind}, high {kind}, n bigint, n_approved bigint, "
                                                 "approval_rate double, information_value double")
