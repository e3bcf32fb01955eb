"""Test column expressions and SQL functions on synthetic edge cases."""

from datetime import UTC, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.expected import assert_rows_equal, get_physical_plan
from tillstar.functions import registry
from tillstar.functions.money import money_sum
from tillstar.functions.rescued import rescued_field_names, rescued_text
from tillstar.functions.text import (
    full_name,
    normalize_email,
    extract_email_domain,
    parse_number_sql,
)
from tillstar.functions.times import parse_iso_time, utc_year
from tillstar.plans.silver import clean_orders, clean_products


def test_email_domain_extraction_and_normalization(frame):
    cases = [
        (" Ann@Post.example ", "Post.example ", "ann@post.example"),
        ("É@x", "x", "É@x"),
        ("a@b@c", "b", None),
        ("a@", "", None),
        ("plain", None, None),
        (None, None, None),
    ]
    emails_df = frame("email string", *(case[:1] for case in cases))
    assert_rows_equal(
        emails_df.select(
            "email", extract_email_domain("email"), normalize_email("email")
        ),
        cases,
    )


def test_full_name_is_null_if_either_part_is_null(frame):
    names_df = frame(
        "first string, last string", ("A ", "B"), ("", ""), (None, "B"), ("A", None)
    )
    assert_rows_equal(
        names_df.select(full_name("first", "last")),
        [("A  B",), (" ",), (None,), (None,)],
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_iso_timestamps_parse_as_utc_in_any_session_time_zone(frame, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    valid_cases = {
        "2024-01-01": datetime(2024, 1, 1, tzinfo=UTC),
        " 2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "1969-12-31T23:59:59.5Z": datetime(
            1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC
        ),
        "2024-01-01T01:00:00+02:00": datetime(2023, 12, 31, 23, tzinfo=UTC),
    }
    invalid_cases = [
        None,
        "",
        "now",
        "2024",
        "10:30",
        "31.12.2023",
        "2023-02-29",
        "2024-01-01\n",
    ]
    input_df = frame(
        "text string", *((text,) for text in (*valid_cases, *invalid_cases))
    )
    parsed_df = input_df.withColumn("time", parse_iso_time("text")).select(
        "*", utc_year("time")
    )
    expected_valid = [(text, time, time.year) for text, time in valid_cases.items()]
    assert_rows_equal(
        parsed_df, expected_valid + [(text, None, None) for text in invalid_cases]
    )


def test_parse_number_accepts_only_plain_decimal_notation(frame):
    cases = [(" -3 ", -3.0, -3), ("1.5", 1.5, None), ("3000000000", 3e9, None)]
    cases += [
        (text, None, None)
        for text in ("12,50", "1e3", "NaN", "+1", "1.", "", "٣", None)
    ]
    input_df = frame("text string", *(case[:1] for case in cases))
    parsed_df = input_df.selectExpr(
        "text", parse_number_sql("text"), parse_number_sql("text", "int")
    )
    assert_rows_equal(parsed_df, cases)


def test_money_sum_preserves_precision_across_magnitudes(spark):
    amounts_df = spark.range(100_001, numPartitions=1).selectExpr(
        "if(id = 0, 1e13, 0.01D) AS amount"
    )
    assert amounts_df.agg(money_sum(F.col("amount"))).first()[0] == 1e13 + 1_000


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_typed_order_dates_are_independent_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    cases = {
        "TIMESTAMP '2023-12-31 20:00:00.000123Z'": datetime(
            2023, 12, 31, 20, 0, 0, 123, UTC
        ),
        # This local time falls in Auckland's daylight saving gap.
        "TIMESTAMP_NTZ '2023-09-24 02:30:00.5'": datetime(
            2023, 9, 24, 2, 30, 0, 500_000, UTC
        ),
        "DATE '1969-01-01'": datetime(1969, 1, 1, tzinfo=UTC),
    }
    for sql_literal, expected in cases.items():
        cleaned_df = clean_orders(spark.sql(f"SELECT {sql_literal} AS order_date"))
        assert_rows_equal(cleaned_df, [(expected, expected.year)])


def test_money_sum_handles_null_nan_infinite_and_negative_amounts(frame):
    amounts_df = frame(
        "id int, amount double", (1, None), (2, nan), (2, 1.0), (3, inf), (4, -0.25)
    )
    totals_df = amounts_df.groupBy("id").agg(money_sum(F.col("amount")))
    assert_rows_equal(totals_df, [(1, 0.0), (2, nan), (3, inf), (4, -0.25)])


def test_rescued_data_is_parsed_only_from_valid_json_objects(frame):
    cases = [
        ('{"b":"1","a":null,"_file_path":"f"}', ["a", "b"], "1"),
        ('{"b":1,"B":"2"}', ["B", "b"], None),
        ('{"a":{"b":"1"}}', ["a"], None),
        (' {"b":"\\u00e9"} ', ["b"], "é"),
        ('{"a":1,"a":2,"b":"x"}', ["a", "b"], "x"),
    ]
    invalid_cases = (
        '{"b":"1',
        '{"b":"1"} x',
        '{"b":"1"}}]',
        '{"b":"1"},"c":2',
        "{'b':'1'}",
        "[]",
        None,
    )
    cases += [
        (text, None, None) for text in (*invalid_cases, '{"b":"1"}],"seal":0} tail')
    ]
    input_df = frame("_rescued_data string", *(case[:1] for case in cases))
    assert_rows_equal(
        input_df.select("*", rescued_field_names(), rescued_text("b")), cases
    )


def test_discount_sql_function_matches_silver_column(spark, frame):
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION discounted(price DOUBLE) RETURN 0D")
    prices_df = frame("price double", (19.99,), (0.0,), (-1.5,), (nan,), (None,))
    result_df = prices_df.selectExpr(
        "price", f"{registry.register_discount(spark)}(price)"
    )
    assert_rows_equal(result_df, clean_products(prices_df))


@pytest.mark.parametrize(
    "register", [registry.register_upper_brand, registry.register_upper_brand_python]
)
def test_upper_brand_uses_full_unicode_case_mapping(spark, frame, register):
    brands = ["Straße", " é ø", "iı", "ǆ", "ﬁn", ""]
    brands_df = frame("brand string", (None,), *((brand,) for brand in brands))
    result_df = brands_df.selectExpr(f"{register(spark)}(brand)")
    assert_rows_equal(result_df, [(None,), *((brand.upper(),) for brand in brands)])


def test_orders_of_year_requires_fact_table_and_prunes_partitions(spark, lake, frame):
    fact_table = lake.fact_orders
    assert "orders_of_year" not in registry.register_functions(spark, fact_table.name)
    fact_table.create(
        frame("order_id string, year int", ("a", 2023), ("b", 2024), ("c", None))
    )
    *_, function_name = registry.register_functions(
        spark, fact_table.name, f"{lake.name}_gold"
    )
    new_session = spark.newSession()
    new_session.sql(f"USE {lake.name}_gold")
    result_df = new_session.sql(f"SELECT * FROM {function_name}(2024)")
    assert_rows_equal(result_df, [("b", 2024.0)])
    assert (
        "= 2024)"
        in get_physical_plan(result_df).partition("PartitionFilters")[2].splitlines()[0]
    )
    assert_rows_equal(new_session.sql(f"SELECT * FROM {function_name}(NULL)"), [])
