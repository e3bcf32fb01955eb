"""Read the rescued data column, where ingestion stores fields that do not match the schema.

`_rescued_data` is a JSON object of those fields, plus the source file under `_file_path`.
A record that is not a JSON object is stored whole under `_broken_record`. Field names that
collide with a reserved key are escaped with an extra leading underscore.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.json_fields import variant_string_sql
from tillstar.functions.sql import quote_literal, quoted

RESCUED_DATA_COLUMN = "_rescued_data"
FILE_PATH_KEY = "_file_path"
CORRUPT_RECORD_KEY = "_broken_record"
RESERVED_KEYS = (CORRUPT_RECORD_KEY, RESCUED_DATA_COLUMN, FILE_PATH_KEY)
RESERVED_KEY_PATTERN = f"_*(?:{'|'.join(RESERVED_KEYS)})"


def rescued_keys() -> Column:
    """Return the sorted rescued keys except `FILE_PATH_KEY`, or null if not a JSON object."""
    keys = f"map_keys({_parse_rescued_sql('map<string,string>')})"
    return F.expr(f"sort_array(array_except({keys}, array('{FILE_PATH_KEY}')))")


def rescued_field_names() -> Column:
    """Return the sorted original (unescaped) names of the rescued fields."""
    fields = F.array_except(rescued_keys(), F.lit(list(RESERVED_KEYS)))
    unescaped = F.transform(
        fields,
        lambda key: F.regexp_replace(key, rf"^_({RESERVED_KEY_PATTERN})\z", "$1"),
    )
    return F.sort_array(unescaped)


def is_corrupt_record() -> Column:
    """Return whether the entire record was rescued because it was not a JSON object."""
    return F.expr(f"{rescued_value_sql(CORRUPT_RECORD_KEY)} IS NOT NULL")


def rescued_text(field_name: str) -> Column:
    """Return a rescued field's string value, or null if it was not rescued or is not a string."""
    return F.expr(variant_string_sql(rescued_value_sql(field_name)))


def rescued_value_sql(field_name: str) -> str:
    """Build SQL that returns a rescued field as a variant, or null if it was not rescued."""
    return f"{_parse_rescued_sql(f'struct<{quoted(field_name)}: variant>')}.{quoted(field_name)}"


def _parse_rescued_sql(schema: str) -> str:
    """Build SQL that parses rescued data with `schema`; null unless it is one valid JSON object.

    Unlike variant parsing, this accepts duplicate keys regardless of the session configuration.
    `from_json` ignores trailing content and returns partial results on error, so the input is
    wrapped in an envelope that must end with the input's checksum, which the input cannot forge.
    """
    checksum = f"xxhash64({RESCUED_DATA_COLUMN})"
    envelope = f"""'{{"records":[' || {RESCUED_DATA_COLUMN} || '],"seal":' || {checksum} || '}}'"""
    envelope_schema = quote_literal(
        f"records array<{schema}>, seal bigint, fault string"
    )
    options = "map('columnNameOfCorruptRecord', 'fault', 'allowSingleQuotes', 'false')"
    is_valid = f"parsed.seal = {checksum} AND parsed.fault IS NULL AND size(parsed.records) = 1"
    return f"""transform(
        array(from_json({envelope}, {envelope_schema}, {options})),
        parsed -> if({is_valid}, get(parsed.records, 0), NULL)
    )[0]"""
