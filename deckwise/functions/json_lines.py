"""Strict JSON Lines parsing, where each line must be exactly one complete JSON value.

Values are returned as *tokens*: a string is a one-character marker followed by its unescaped
content, and any other value is its JSON text. ``from_json`` alone can't distinguish ``"1"`` from
``1``, so every string is prefixed with the marker ``s`` before parsing.

``from_json`` also ignores trailing content after the first value. To detect it, each line is parsed
as the first item of an array whose second item is a sentinel containing the line's hash. The
sentinel ends up in second position only if the line is exactly one value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace, split

from deckwise.functions.expressions import with_column_evaluated_once

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_UNESCAPED_TEXT_PATTERN = r'[^"\\\x00-\x1f]*+'
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17}+)"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]{{1,99}}+)?+"
_SIMPLE_TOKEN_PATTERNS = {
    "string": f'("{_UNESCAPED_TEXT_PATTERN})"',
    "integer": f"({_INTEGER_PATTERN})",
    "number": f"({_NUMBER_PATTERN})",
}


def with_json_tokens(
    df: DataFrame, line_col: str, expected_types: Mapping[str, str]
) -> DataFrame:
    """Add ``tokens`` for the expected top-level keys, in order, or null for a non-object line.

    Keys are case-sensitive, and a duplicate key takes its last value. Most lines are flat objects
    without escapes whose values have the expected type (``string``, ``integer`` or ``number``).
    These take a regex fast path, about twice as fast as the parser, and are flagged ``as_expected``.
    """
    group_refs = "\n".join(f"${group}" for group in range(1, len(expected_types) + 2))
    captured = split(
        regexp_replace(line_col, _simple_object_pattern(expected_types), group_refs),
        "\n",
    )
    fields_ddl = ", ".join(f"s{key} STRING" for key in expected_types)
    items_sql = _parse_items(
        line_col, f"STRUCT<{fields_ddl}, end STRING>", _rewrite_long_keys(line_col)
    )
    items = expr(f"IF(as_expected, NULL, {items_sql})")
    parsed_fields = ", ".join(f"get(_items, 0).s{key}" for key in expected_types)
    captured_df = with_column_evaluated_once(df, "_captured", captured).withColumn(
        "as_expected", expr("NOT array_contains(_captured, '')")
    )
    tokens = expr(
        f"IF(as_expected, _captured, IF({_is_fully_parsed(line_col)}, array({parsed_fields}), NULL))"
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(captured_df, "_items", items), "tokens", tokens
    ).drop("_captured", "_items")


def explode_json_keys(df: DataFrame, line_col: str) -> DataFrame:
    """Explode each JSON object line into one row per top-level ``key`` with its last ``token``."""
    items = expr(_parse_items(line_col, "MAP<STRING, STRING>"))
    has_later_duplicate = (
        "array_contains(slice(_keys, _position + 2, size(_keys)), _key)"
    )
    return (
        with_column_evaluated_once(df, "_items", items)
        .filter(_is_fully_parsed(line_col))
        .selectExpr("*", "map_keys(get(_items, 0)) AS _keys")
        .selectExpr("*", "size(array_distinct(_keys)) < size(_keys) AS _has_repeats")
        .selectExpr("*", "posexplode(get(_items, 0)) AS (_position, _key, token)")
        .filter(f"NOT (_has_repeats AND {has_later_duplicate})")
        .selectExpr(*df.columns, "substr(_key, 2) AS key", "token")
    )


def is_json_value(line_col: str) -> Column:
    """Return whether a line is exactly one complete JSON value other than ``null``."""
    second_item = f"get({_parse_items(line_col, 'STRING')}, 1)"
    return expr(
        rf"{second_item} <=> {_sentinel_item(line_col)} AND {line_col} NOT RLIKE r'\A\s*null'"
    )


def token_type(token: str) -> str:
    """Return SQL for the JSON type of a parsed token. An ``integer`` must fit in 64 bits."""
    return f"""CASE WHEN startswith({token}, 's') THEN 'string'
                    WHEN {token} IS NULL THEN 'null'
                    WHEN {token} RLIKE '^-?[0-9]+$'
                         AND try_cast({token} AS BIGINT) IS NOT NULL THEN 'integer'
                    WHEN {token} IN ('true', 'false') THEN 'boolean'
                    WHEN startswith({token}, '{{') THEN 'object'
                    WHEN startswith({token}, '[') THEN 'array'
                    ELSE 'float' END"""


def token_string(token: str) -> str:
    """Return SQL for the content of a string token."""
    return f"substr({token}, 2)"


def token_double(token: str) -> str:
    """Return SQL for the value of a number token. The parser quotes numbers that overflow."""
    return f"""try_cast(replace({token}, '"') AS DOUBLE)"""


def _simple_object_pattern(expected_types: Mapping[str, str]) -> str:
    """Build the fast-path regex. It matches any line, capturing each expected key's token and, for
    a simple flat object, the closing brace."""
    expected_members = "|".join(
        f'{key}": ?+{_SIMPLE_TOKEN_PATTERNS[json_type]}'
        for key, json_type in expected_types.items()
    )
    other_key = f'(?!(?:{"|".join(expected_types)})"){_UNESCAPED_TEXT_PATTERN}'
    other_member = f'{other_key}": ?+(?:"{_UNESCAPED_TEXT_PATTERN}"|{_NUMBER_PATTERN}|true|false|null)'
    member = rf'"(?>{expected_members}|{other_member})(?:, ?+(?=")|(?=\}}))'
    return rf"(?s)\A(?: ?+\{{(?:{member})*+(\}}(?= ?\z)))?.*"


def _sentinel_item(line_col: str) -> str:
    return f"""concat('{{"end":', xxhash64({line_col}), '}}')"""


def _rewrite_long_keys(line_col: str) -> str:
    """Return SQL that works around the parser's 50,000-character key limit. Long keys are never
    expected keys, so each is rewritten as the value of an empty key, where it is still validated.
    """
    json_string = r'"(?:[^"\\]++|\\.)*+"'
    long_key = rf'(?={json_string}\s*+:)"(?:[^"\\]|\\.){{200}}'
    up_to_long_key = rf'\G((?:[^"]++|(?!{long_key}){json_string})*+)({json_string})'
    rewritten_line = (
        f"""regexp_replace({line_col}, r'{up_to_long_key}', '$1"":$2,""')"""
    )
    return f"IF(octet_length({line_col}) > 40000, {rewritten_line}, {line_col})"


def _parse_items(
    line_col: str, item_type: str, rewritten_line: str | None = None
) -> str:
    marked_line = f"""regexp_replace({rewritten_line or line_col}, r'{_STRING_PATTERN}', '"s$1')"""
    json_array = f"concat('[', {marked_line}, ',', {_sentinel_item(line_col)}, ']')"
    return f"from_json({json_array}, 'ARRAY<{item_type}>', {_STRICT_JSON_OPTIONS})"


def _is_fully_parsed(line_col: str) -> str:
    return f"(get(_items, 1).end = string(xxhash64({line_col})) AND get(_items, 0) IS NOT NULL)"
