"""ROC AUC with its standard error, and whether two scores of the same rows really differ.

The AUC is the mean, over rows of one outcome, of the share of opposite rows that a row is ranked
correctly against.  How much these shares vary between rows tells how sure the AUC is; how much their
difference between two scores varies tells how sure a difference is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.ranking import weights_before
from lendwise.workspace import materialize


def ranked_correctly(rows: DataFrame, id_col: str, positive: str, scores: Sequence[str]) -> DataFrame:
    """``id``, ``positive``, ``score`` (a column's name) and ``share``: the share of rows of the opposite
    outcome that the row is ranked correctly against, ties counting one half."""
    each = F.explode(F.array(*(F.struct(F.lit(s).alias("score"), F.col(s).alias("value")) for s in scores)))
    long = materialize(rows.select(F.col(id_col).alias("id"), F.col(positive).alias("positive"), each.alias("s")).select("id", "positive", "s.*"))
    counts = long.groupBy("score", "value").agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("n"))
    placed = weights_before(counts, ["score"], "value", ["p", "n"])
    below = (F.col("n_before") + F.col("n") / 2) / F.col("n_group")
    above = 1 - (F.col("p_before") + F.col("p") / 2) / F.col("p_group")
    shares = placed.select("score", "value", F.when(F.col("n_group") > 0, below).alias("below"), F.when(F.col("p_group") > 0, above).alias("above"))
    return long.join(shares, ["score", "value"]).select("id", "positive", "score", F.when(F.col("positive"), F.col("below")).otherwise(F.col("above")).alias("share"))


def compare_auc(rows: DataFrame, id_col: str, positive: str, score: str, others: Sequence[str]) -> list[dict]:
    """For each of ``others``: its AUC beside that of ``score``, their difference with its standard error,
    and the two-sided p-value of no difference.

    ``id_col`` tells rows apart; ``positive`` and all scores must be known.  Values are None unless
    both outcomes occur, errors also if one occurs only once.
    """
    shares = ranked_correctly(rows, id_col, positive, [score, *others])
    per_row = shares.groupBy("id", "positive").agg(F.max(F.when(F.col("score") == score, F.col("share"))).alias("own"),
                                                   F.collect_list(F.struct("score", "share")).alias("all"))
    paired = per_row.select("positive", "own", F.explode("all").alias("other")).select("positive", "own", "other.*")
    found = {(r["score"], r["positive"]): r for r in paired.groupBy("score", "positive").agg(
        F.count(F.lit(1)).alias("n"), F.avg("own").alias("own"), F.avg("share").alias("share"), F.var_samp(F.col("own") - F.col("share")).alias("variance")).collect()}
    results = []
    for other in others:
        true, false = found.get((other, True)), found.get((other, False))
        result = {"score": other, "n": sum(r["n"] for r in (true, false) if r), "auc": None, "auc_other": None, "difference": None, "standard_error": None, "p_value": None}
        if true and false:
            result |= {"auc": true["own"], "auc_other": true["share"], "difference": true["own"] - true["share"]}
            if min(true["n"], false["n"]) > 1:
                error = math.sqrt(true["variance"] / true["n"] + false["variance"] / false["n"])
                same = abs(result["difference"]) < 1e-15
                p = (1.0 if same else 0.0) if error == 0 else math.erfc(abs(result["difference"]) / error / math.sqrt(2))
                result |= {"standard_error": error, "p_value": p}
        results.append(result)
    return results
