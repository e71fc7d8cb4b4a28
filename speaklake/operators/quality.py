"""Data-quality rules evaluated as single-pass aggregates.

Each rule set is one `agg` of conditional counts per table (one job per table, not one per
rule), reshaped to one row per rule with `unpivot`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speaklake.functions.columns import count_if


def rule_counts(df: DataFrame, rules: dict[str, Column], name_col: str = "rule", value_col: str = "violations") -> DataFrame:
    """One row per named rule with the number of rows for which the predicate holds."""
    names = list(rules)
    tags = [f"_r{i}" for i in range(len(names))]
    wide = df.agg(*[count_if(F.coalesce(c, F.lit(False))).alias(t) for t, c in zip(tags, rules.values())])
    long = wide.unpivot([], tags, "_tag", value_col)
    label = F.create_map(*[F.lit(x) for pair in zip(tags, names) for x in pair])
    return long.select(label[F.col("_tag")].alias(name_col), value_col)


def outside(c: Column, lo: float, hi: float) -> Column:
    return (c < lo) | (c > hi)


def duplicate_keys(df: DataFrame, batch: str, keys: list[str]) -> DataFrame:
    """Distinct (batch, key) pairs held by more than one row, and rows in excess of one per pair."""
    g = df.groupBy(batch, *keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return g.agg(F.count(F.lit(1)).alias("duplicate_keys"),
                 F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


class QualityError(Exception):
    """Raised by a gate when a rule reports violations; nothing has been written."""


def enforce(counts: DataFrame, value_col: str = "violations", name_col: str = "rule") -> None:
    """Fail when any rule count is above zero (one small action on the aggregated rows)."""
    bad = counts.where(F.col(value_col) > 0).select(name_col, value_col).collect()
    if bad:
        raise QualityError(", ".join(f"{r[0]}={r[1]}" for r in bad))
