"""Reconstruct clean conversations from email and forum threads with quoted replies.

A line's leading `>` markers give its quote level. Passages at every level are normalized and
hashed, and a join on the hash matches each quote to its original message. This identifies the
parent of each reply. Quoted text is then removed to avoid duplicates in the training data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.reply_order import MESSAGE_KEYS, compute_thread_positions
from tillstar.llm.text import let, runs, text_or_empty
from tillstar.operators.ordered import ordered_groups
from tillstar.operators.skew import equi_join, lookup_join
from tillstar.sources.scratch import materialize

QUOTE_MARKS = r"^(?:[ \t]*+>)++[ \t]?"
# Matches the attribution line before a quote, in English, German, French and Spanish.
ATTRIBUTION = (
    r"(?<![^\n])[^\n]{0,200}\b(?:wrote|schrieb[^\n]{0,80}|a écrit|escribió) ?:\s*+\z"
)
SENTENCE_END = r"(?<=[.!?])\s+"
BLANK_CHARACTERS = " \t\r\n"
MESSAGES_PER_PART = 256


def link_quoted_replies(messages: DataFrame) -> DataFrame:
    """Strip quotes from (`conv_id`, `turn`, `role`, `text`) rows and add threading columns:

    - `position` and `depth`: the 0-based preorder position and depth in the reply tree;
    - `reply_to` and `linked`: the parent's turn, and whether it was inferred from a quote;
    - `quote_depth`: the message's maximum quote level.

    The parent is the earlier message in the conversation that matches the most text at the
    outermost quote level with a match. Ties go to the later message. With no matching quote, the
    parent defaults to the previous message.

    Identical rows are deduplicated. Null turns sort first, and ties are broken by role and text
    hash. Rows with a null `conv_id` form one conversation. Null or quote-only messages are kept
    with empty text. Other columns are ignored, and empty input produces empty output.
    """
    deduped = messages.select(
        "conv_id", "turn", "role", text_or_empty().alias("text")
    ).distinct()
    parsed = deduped.withColumns(
        {"digest": F.xxhash64("text"), "blocks": _split_quote_blocks()}
    ).drop("text")
    conversations = ordered_groups(
        materialize(parsed), ["conv_id"], ["turn", "role", "digest"]
    )
    numbered = materialize(conversations.with_row_number("number").rows)

    quote_links = _join_on_message(
        numbered.select(*MESSAGE_KEYS), _find_quoted_messages(numbered), "left"
    )
    replies = materialize(
        quote_links.withColumn("parent", F.coalesce("quoted", F.col("number") - 1))
    )
    parent_turns = numbered.selectExpr(
        "conv_id", "number AS parent", "turn AS reply_to"
    )
    with_reply_to = lookup_join(
        replies, parent_turns, ["conv_id", "parent"], null_safe=True
    )

    unquoted_blocks = F.filter(
        "blocks", lambda block: (block.level == 0) & (block.text != "")
    )
    cleaned = numbered.withColumns(
        {
            "text": F.array_join(unquoted_blocks.text, "\n"),
            "quote_depth": F.array_max("blocks.level"),
        }
    )
    return _join_on_message(
        cleaned, _join_on_message(with_reply_to, compute_thread_positions(replies))
    ).select(
        *("conv_id", "position", "turn", "role", "text", "reply_to", "depth"),
        F.col("quoted").isNotNull().alias("linked"),
        "quote_depth",
    )


def build_transcripts(
    messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Group `link_quoted_replies` output into (`conv_id`, `part`, `messages`) for chat templates.

    Long conversations are split into parts so that rows fit in task memory without truncation.
    """
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    message = F.struct("role", F.col("text").alias("content")).alias("message")
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", message))
    ).message
    return messages.groupBy("conv_id", part).agg(sorted_messages.alias("messages"))


def _join_on_message(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    return equi_join(left, right, MESSAGE_KEYS, how, null_safe=True)


def _split_quote_blocks() -> Column:
    """Group consecutive lines by quote `level`, stripping quote markers and attribution lines."""

    def get_quote_level(line: Column) -> Column:
        return F.regexp_count(F.regexp_extract(line, QUOTE_MARKS, 0), F.lit(">"))

    def build_block(lines: Column, levels: Column, run: Column) -> Column:
        block_lines = F.slice(lines, run.start + 1, run.stop - run.start)
        stripped = F.transform(
            block_lines, lambda line: F.regexp_replace(line, QUOTE_MARKS, "")
        )
        text = F.array_join(stripped, "\n")
        precedes_quote = F.get(levels, run.stop) > run.value
        text = F.when(
            precedes_quote, F.regexp_replace(text, ATTRIBUTION, "")
        ).otherwise(text)
        text = F.btrim(text, F.lit(BLANK_CHARACTERS))
        return F.struct(run.value.alias("level"), text.alias("text"))

    def group_lines(lines: Column) -> Column:
        return let(
            F.transform(lines, get_quote_level),
            lambda levels: F.transform(
                runs(levels), lambda run: build_block(lines, levels, run)
            ),
        )

    return let(F.split("text", "\n"), group_lines)


def _hash_passages(messages: DataFrame) -> DataFrame:
    """Hash each block, line and sentence. Sentence hashes still match after text is rewrapped."""
    text = F.col("text")
    passages = F.concat(F.array(text), F.split(text, "\n"), F.split(text, SENTENCE_END))
    normalized = F.trim(F.regexp_replace(F.lower("piece"), r"[^\p{L}\p{N}]+", " "))
    return (
        messages.select(*MESSAGE_KEYS, F.inline("blocks"))
        .select(
            *MESSAGE_KEYS, "level", F.explode(F.array_distinct(passages)).alias("piece")
        )
        .select(*MESSAGE_KEYS, "level", F.explode(F.array(normalized)).alias("normal"))
        .where("normal != ''")
        .selectExpr(
            *MESSAGE_KEYS, "level", "xxhash64(normal) AS hash", "length(normal) AS n"
        )
    )


def _find_quoted_messages(messages: DataFrame) -> DataFrame:
    """For each message with a matched quote, return the source message's number as `quoted`."""
    passages = materialize(_hash_passages(messages))
    join_keys = ["conv_id", "hash"]
    originals = (
        passages.where("level = 0")
        .groupBy(*join_keys)
        .agg(F.min("number").alias("quoted"))
    )
    candidates = (
        lookup_join(
            passages.where("level > 0"), originals, join_keys, "inner", null_safe=True
        )
        .where("quoted < number")
        .groupBy(*MESSAGE_KEYS, "level", "quoted")
        .agg(F.sum("n").alias("n"))
    )
    best_match = F.max(F.struct(-F.col("level"), "n", "quoted")).quoted
    return candidates.groupBy(*MESSAGE_KEYS).agg(best_match.alias("quoted"))
