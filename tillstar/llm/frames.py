"""DataFrame helpers for passing input rows through an operator, regardless of column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.jvm import get_broadcast_threshold
from tillstar.llm.text import text_or_empty
from tillstar.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000


def row_key() -> Column:
    """Build a non-null join key, `key`, that distinguishes texts with the same `doc_id`."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("digest")).alias("key")


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select `key` and `text`, replacing null text with an empty string."""
    return docs_df.select(row_key(), text_or_empty().alias("text"))


def pack_rows(docs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with the added `columns`."""
    return docs_df.select(F.struct("*").alias("row"), *columns)


def unpack_rows(packed_df: DataFrame) -> DataFrame:
    """Restore the original columns from the struct created by `pack_rows`."""
    return packed_df.select("row.*")


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns, evaluating it once regardless of downstream use.

    The optimizer inlines a regular column's expression into every filter that references it, but
    does not inline generator output.
    """
    return F.inline(F.array(struct))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if broadcasting is enabled and `df` is within `MAX_BROADCAST_ROWS`.

    `df` should be materialized and have narrow rows, as its size is checked by counting them.
    Broadcasting avoids shuffling the texts it is joined to. Above the limit, Spark shuffles.
    """
    broadcast_enabled = get_broadcast_threshold(df.sparkSession) >= 0
    return (
        F.broadcast(df)
        if broadcast_enabled and df.count() <= MAX_BROADCAST_ROWS
        else df
    )


def join_texts(results_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join results (one per `key`) to their texts, shuffling only matched texts if there are few."""
    results_df = materialize(results_df)
    matched_texts_df = texts_df.join(
        broadcast_if_small(results_df.select("key")), "key", "left_semi"
    )
    return matched_texts_df.join(results_df, "key")
