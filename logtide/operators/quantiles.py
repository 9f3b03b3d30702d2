"""Approximate quantiles whose rank error holds even when values repeat.

``percentile_approx`` returns an input value at about rank ``q * n``, but
when that value repeats, the number of values at most it can overshoot the
rank by the size of the tie. Here the sketch's answer is a candidate; one
more pass counts, per group, the values below and at most the candidate and
finds the largest value below it, and the one of the two whose count is
closer to ``q * n`` is returned. Both passes aggregate partially before
shuffling, and the candidates are joined back on the group key (one row
per group), so a hot group is never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantiles(rows: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float],
              names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per group: ``samples`` and one column per quantile, each an input value of the group."""
    base = rows.select(*groups, F.col(value).alias("__v")).where(F.col("__v").isNotNull())
    cand = base.groupBy(*groups).agg(F.count(F.lit(1)).alias("samples"),
                                     F.percentile_approx("__v", list(qs), accuracy).alias("__p"))
    # Candidates carry renamed group columns so the self-join is unambiguous; NULL groups match null-safely.
    cand = cand.select(*[F.col(g).alias(f"__g{j}") for j, g in enumerate(groups)], "samples",
                       *[F.col("__p")[i].alias(f"__c{i}") for i in range(len(qs))])
    cond = [F.col(g).eqNullSafe(F.col(f"__g{j}")) for j, g in enumerate(groups)]
    joined = base.join(cand, cond).select(*groups, "__v", "samples", *[f"__c{i}" for i in range(len(qs))])
    aggs = []
    for i in range(len(qs)):
        c = F.col(f"__c{i}")
        aggs += [F.count(F.when(F.col("__v") <= c, 1)).alias(f"__le{i}"),
                 F.count(F.when(F.col("__v") < c, 1)).alias(f"__lt{i}"),
                 F.max(F.when(F.col("__v") < c, F.col("__v"))).alias(f"__prev{i}")]
    stats = joined.groupBy(*groups, "samples", *[f"__c{i}" for i in range(len(qs))]).agg(*aggs)
    out = []
    for i, (q, name) in enumerate(zip(qs, names)):
        target = F.lit(q) * F.col("samples")
        use_prev = F.col(f"__prev{i}").isNotNull() & (
            F.abs(F.col(f"__lt{i}") - target) < F.abs(F.col(f"__le{i}") - target))
        out.append(F.when(use_prev, F.col(f"__prev{i}")).otherwise(F.col(f"__c{i}")).alias(name))
    return stats.select(*groups, "samples", *out)
