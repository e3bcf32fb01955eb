"""SQL expression builders for inspecting JSON objects of unknown schema within the JVM.

Values are kept as variants to preserve their original types: `3`, `3.0` and `"3"` stay distinct.
"""

FIELD_MAP_TYPE = "map<string,variant>"
NESTED = "nested"


def parse_with_checksum_sql(json_expr: str) -> str:
    """Return SQL that parses a JSON string as a `[value, checksum]` array for `fields_sql`.

    The parser ignores anything after the first value, and the input could close any fixed wrapper.
    It cannot forge its own hash, so it is exactly one value if the second element is the checksum.
    """
    return f"try_parse_json('[' || {json_expr} || ',' || xxhash64({json_expr}) || ']')"


def fields_sql(parsed_expr: str, json_expr: str) -> str:
    """Return SQL for a map of top-level fields, null unless the input is exactly one JSON object."""
    checksum_matches = (
        f"try_variant_get({parsed_expr}, '$[1]', 'bigint') = xxhash64({json_expr})"
    )
    return f"if({checksum_matches}, try_variant_get({parsed_expr}, '$[0]', '{FIELD_MAP_TYPE}'), NULL)"


def variant_type_sql(variant_expr: str) -> str:
    """Return SQL for a variant's type name, such as `BIGINT`, `DECIMAL(3,2)`, `OBJECT` or `VOID`."""
    return f"substring_index(schema_of_variant({variant_expr}), '<', 1)"


def is_of_type_sql(variant_expr: str, *types: str) -> str:
    """Return SQL that checks a variant against `types` (SQL types or `NESTED`), ignoring precision."""
    type_literals = ", ".join(
        "'OBJECT', 'ARRAY'" if t == NESTED else f"'{t.upper()}'" for t in types
    )
    return f"substring_index({variant_type_sql(variant_expr)}, '(', 1) IN ({type_literals})"


def variant_string_sql(variant_expr: str) -> str:
    """Return SQL that extracts a variant's string value, or null for any other type."""
    return f"if(schema_of_variant({variant_expr}) = 'STRING', CAST({variant_expr} AS string), NULL)"


def json_type_sql(type_expr: str) -> str:
    """Return SQL that maps a variant type name to `bigint`, `double`, `boolean`, `string` or `NESTED`.

    The type of a JSON null (`VOID`) maps to null.
    """
    # Integers are parsed as decimals only if they overflow 64 bits.
    return f"""CASE
        WHEN {type_expr} RLIKE '^DECIMAL.(19|[23][0-9]),0' THEN 'bigint'
        WHEN {type_expr} LIKE 'DECIMAL%' THEN 'double'
        WHEN {type_expr} IN ('OBJECT', 'ARRAY') THEN '{NESTED}'
        WHEN {type_expr} != 'VOID' THEN lower({type_expr})
    END"""
