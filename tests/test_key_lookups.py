"""Tests that natural-key dimension lookups avoid shuffling the input rows."""

from tests.expected import assert_rows_equal, bytes_shuffled
from tests.feeds import NOTE_BYTES, with_notes
from tillstar.operators.star import DimensionLookup, with_dimension_keys


def test_large_dimension_lookup_avoids_input_shuffle_when_few_ids_are_unmatched(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    dimension_df = spark.range(2_000).selectExpr("sha2(string(id DIV 2), 512) AS id")
    sequence_df = spark.range(-2, 1_000).selectExpr(
        "id AS seq_no", "nullif(id, -1) AS number"
    )
    input_df = with_notes(
        sequence_df.selectExpr("seq_no", "sha2(string(number), 512) AS id")
    )
    with bytes_shuffled(spark) as shuffle_bytes:
        result_df = with_dimension_keys(
            input_df, [DimensionLookup.of_ids(dimension_df, "id", "key")]
        )
        assert_rows_equal(
            result_df, input_df.selectExpr("*", "if(seq_no >= 0, id, NULL)")
        )
    assert shuffle_bytes[0] < 200 * NOTE_BYTES
