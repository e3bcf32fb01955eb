"""Tests for data quality rule actions and frequent value detection."""

import pytest

from tests.expected import assert_rows_equal
from tillstar.operators.profile import find_frequent_values
from tillstar.operators.quality import RuleViolationError, rule_metrics
from tillstar.plans.silver import validate_and_append, publish_with_quarantine

RULES = {"named": "name IS NOT NULL", "priced": "price > 0"}


@pytest.fixture
def goods(frame):
    rows = [(1, "", 1), (2, None, 1), (3, "a", None), (4, None, -1), (4, None, -1)]
    return frame("seq_no int, name string, price int", *rows)


def test_null_rule_result_counts_as_violation(goods):
    assert_rows_equal(rule_metrics(goods, RULES), [("named", 2, 3), ("priced", 2, 3)])


def test_publishes_valid_rows_and_quarantines_invalid_rows_with_failed_rules(
    lake, goods
):
    clean_table = lake.table("silver", "clean")
    quarantine_table = lake.table("silver", "quarantine")
    publish_with_quarantine(goods, RULES, clean_table, quarantine_table)
    assert_rows_equal(clean_table.read(), [(1, "", 1)])
    expected_failures = [
        (2, "named"),
        (3, "priced"),
        (4, "named,priced"),
        (4, "named,priced"),
    ]
    assert_rows_equal(
        quarantine_table.read().select("seq_no", "failed_rules"), expected_failures
    )


def test_failed_validation_reports_violated_rules_and_writes_nothing(lake, goods):
    table = lake.table("silver", "goods")
    with pytest.raises(
        RuleViolationError, match=r"named \(3 rows\), priced"
    ) as exc_info:
        validate_and_append(table, goods, RULES)
    assert tuple(exc_info.value.figures) == (5, 4, 2)
    assert not table.path.exists()


def test_finds_frequent_values_in_long_tailed_distribution(spark):
    value_expr = "CASE WHEN id < 1000 THEN -1 WHEN id % 101 = 0 THEN -2 WHEN id % 3 != 0 THEN id END"
    df = spark.range(100_000).selectExpr(f"{value_expr} AS value", "id")
    assert_rows_equal(
        find_frequent_values(df, ["value", "id"], 0.01),
        [("value", "-1", 1_000, 100_000)],
    )
