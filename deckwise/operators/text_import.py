"""Parse exported text lines back into typed game records."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace, split

from deckwise.functions.expressions import with_column_evaluated_once
from deckwise.functions.formats import GAME_FORMAT

_TEXT_PATTERN = ".*?"
_INTEGER_PATTERN = "-?[0-9]+"
_DECIMAL_PATTERN = "-?[0-9]+[.][0-9]+(?:[Ee][-+]?[0-9]+)?"
_SIDE_VALUE_PATTERNS = [
    _TEXT_PATTERN,
    _TEXT_PATTERN,
    _DECIMAL_PATTERN,
    _INTEGER_PATTERN,
]
_VALUE_PATTERNS = [
    _TEXT_PATTERN,
    *_SIDE_VALUE_PATTERNS,
    *_SIDE_VALUE_PATTERNS,
    _INTEGER_PATTERN,
    _INTEGER_PATTERN,
]


def _build_line_pattern() -> str:
    """Build the full-line regex. Atomic groups end each value at its separator's *first* match."""
    prefix, *separators = map(re.escape, GAME_FORMAT.split("%s"))
    value_groups = "".join(
        f"(?>({pattern}){separator})"
        for pattern, separator in zip(_VALUE_PATTERNS, separators, strict=True)
    )
    return rf"(?s)\A{prefix}{value_groups}\z"


def parse_game_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into game columns and flag malformed lines as ``damaged``.

    Exported values aren't escaped, so a line is valid only if it matches the format in full.
    """
    # Extract all values in one regex match, delimited by newline: the only character that a line
    # can't contain.
    replacement = "\n".join(
        f"${group_index}" for group_index in range(1, len(_VALUE_PATTERNS) + 1)
    )
    values = split(regexp_replace("line", _build_line_pattern(), replacement), "\n")
    return (
        with_column_evaluated_once(lines, "_values", values)
        .selectExpr(
            "* EXCEPT (_values)",
            "get(_values, 0) AS date",
            f"{_side_struct_sql(1)} AS player1",
            f"{_side_struct_sql(5)} AS player2",
            "try_cast(get(_values, 9) AS INT) AS crown1",
            "try_cast(get(_values, 10) AS INT) AS crown2",
        )
        .selectExpr(
            "*",
            """player1.clan_trophies IS NULL OR player2.clan_trophies IS NULL
               OR crown1 IS NULL OR crown2 IS NULL AS damaged""",
        )
    )


def _side_struct_sql(start_index: int) -> str:
    player, cards, strength, clan = (
        f"get(_values, {start_index + offset})" for offset in range(4)
    )
    return f"""struct({player} AS id,
                      struct({cards} AS cards, try_cast({strength} AS DOUBLE) AS strength) AS deck,
                      try_cast({clan} AS INT) AS clan_trophies)"""
