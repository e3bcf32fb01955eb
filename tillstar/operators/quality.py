"""Named row-level data quality rules, with helpers to count, drop, quarantine or fail on bad rows.

A rule is a SQL predicate. A row passes only if it evaluates to true, so null is a failure.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Rules = Mapping[str, str]


class RuleViolationError(ValueError):
    """Raised when rows violate enforced rules.

    `counts` maps each violated rule to its failed row count; `figures` holds the requested metrics.
    """

    def __init__(self, counts: Mapping[str, int], metrics: Row):
        summary = ", ".join(f"{name} ({count} rows)" for name, count in counts.items())
        super().__init__(f"broken rules: {summary}")
        self.counts = counts
        self.figures = metrics


def passes(rule: str) -> Column:
    """Return a non-null boolean column that is true if the row passes `rule`."""
    return F.expr(rule).eqNullSafe(True)


def passes_all(rules: Rules) -> Column:
    """Return a non-null boolean column that is true if the row passes every rule."""
    return reduce(and_, map(passes, rules.values()), F.lit(True))


def violation_counts(rules: Rules) -> list[Column]:
    """Return one aggregate per rule that counts its failing rows, aliased to the rule name."""
    return [F.count_if(~passes(rule)).alias(name) for name, rule in rules.items()]


def drop_failing(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep only the rows that pass every rule. Supports batch and streaming DataFrames."""
    return df.where(passes_all(rules))


def get_failing_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that `drop_failing` drops, with the violated rule names in `failed_rules`."""
    failed_rules = F.concat_ws(
        ",", *(F.when(~passes(rule), name) for name, rule in rules.items())
    )
    return df.where(~passes_all(rules)).withColumn("failed_rules", failed_rules)


def rule_metrics(
    df: DataFrame, rules: Rules, group_cols: Sequence[str] = (), **metrics: Column
) -> DataFrame:
    """Compute pass/fail counts per group and rule, plus any group-level `metrics`, in one pass."""
    counts_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("_rows"),
        F.map_from_arrays(F.lit(list(rules)), F.array(*violation_counts(rules))).alias(
            "_failed"
        ),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    per_rule_df = counts_df.select(
        "*", F.explode("_failed").alias("rule_name", "failed_rows")
    )
    passed_count = (F.col("_rows") - F.col("failed_rows")).alias("passed_rows")
    return per_rule_df.select(
        *group_cols, "rule_name", passed_count, "failed_rows", *metrics
    )


def enforce_rules(df: DataFrame, rules: Rules, *metrics: Column) -> Row:
    """Raise if any row violates a rule; else return `row_count` and `metrics` from the same pass."""
    counts, metrics_row = df.agg(
        F.struct(*violation_counts(rules)),
        F.struct(F.count("*").alias("row_count"), *metrics),
    ).first()
    if violations := {name: count for name, count in counts.asDict().items() if count}:
        raise RuleViolationError(violations, metrics_row)
    return metrics_row
