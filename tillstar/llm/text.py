"""Column expressions for text processing. Each runs in time linear in the text length."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace word delimiters, as a regex character class without the brackets.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace. Consecutive delimiters produce empty strings.

    Splitting on a single literal character avoids the regex engine and is twice as fast.
    """
    for char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.split(text, " ")


def words(text: Column, separators: str | None = None) -> Column:
    """Split into non-empty tokens on whitespace, or on the `separators` character class."""
    tokens = (
        F.split(text, f"[{separators}]") if separators else split_on_whitespace(text)
    )
    return F.array_remove(tokens, "")


def count_chars(text: Column, char_class: str) -> Column:
    """Count the code points matching a regex character class, given without brackets."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count - 1`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def ngram_hashes(tokens: Column, n: int) -> Column:
    """Return a 64-bit hash of each n-gram. `tokens` should be a plain column or bound by `let`."""
    starts = index_range(F.size(tokens) - (n - 1))
    return F.transform(starts, lambda i: F.xxhash64(*(tokens[i + k] for k in range(n))))


def runs(values: Column) -> Column:
    """Run-length encode an array bound by `let` into (`value`, `start`, `stop`) structs."""
    size = F.size(values)
    run_starts = F.filter(
        index_range(size), lambda i: (i == 0) | (values[i] != values[i - 1])
    )
    return let(
        run_starts,
        lambda starts: F.transform(
            starts,
            lambda start, k: F.struct(
                values[start].alias("value"),
                start.alias("start"),
                F.coalesce(F.get(starts, k + 1), size).alias("stop"),
            ),
        ),
    )


def count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of `spans`, given as (`start`, `stop`) structs."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc.reach, span.stop)
        newly_covered = max_stop - F.greatest(acc.reach, span.start)
        return F.struct(
            (acc.total + newly_covered).alias("total"), max_stop.alias("reach")
        )

    initial = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(F.sort_array(spans), initial, merge_span).total
