"""Column expressions for names, email addresses and numeric strings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.sql import quote_literal

INTEGER_PATTERN = r"^ *(-?\d+) *\z"
DECIMAL_PATTERN = r"^ *(-?\d+(?:\.\d+)?) *\z"
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def extract_email_domain(email: Column | str) -> Column:
    """Return the text after the first `@`, up to the next if any, or null if there is no `@`."""
    return F.get(F.split(email, "@", 3), 1)


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email; return null unless it has one `@` with text on both sides.

    Only ASCII letters are lowercased, as the case of other letters may distinguish mailboxes.
    """
    trimmed = F.trim(email)
    lowercased = F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    return F.when(trimmed.rlike(r"^[^@]+@[^@]+\z"), lowercased)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space, or return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def parse_number_sql(expr: str, data_type: str = "double") -> str:
    """Build SQL that parses a plain numeric string, ignoring leading and trailing spaces.

    Ambiguous values such as `12,50`, `3 pcs` or `NaN` become null.
    """
    pattern = INTEGER_PATTERN if data_type in INTEGER_TYPES else DECIMAL_PATTERN
    return f"try_cast(nullif(regexp_extract({expr}, {quote_literal(pattern)}), '') AS {data_type})"
