"""Validate raw match report lines and parse them into typed games, recording rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from deckwise.functions.expressions import with_column_evaluated_once
from deckwise.functions.json_lines import (
    is_json_value,
    token_double,
    token_string,
    token_type,
    with_json_tokens,
)
from deckwise.schemas import GAME_COLUMNS

# JSON keys and types of a match report. "deck" is the deck's strength; "cards" is the deck itself.
REPORT_FIELD_TYPES = {
    "date": "string",
    "player": "string",
    "player2": "string",
    "cards": "string",
    "cards2": "string",
    "deck": "number",
    "deck2": "number",
    "clanTr": "integer",
    "clanTr2": "integer",
    "crown": "integer",
    "crown2": "integer",
}

# Validation status of a line: "ok" or the rejection reason.
STATUSES = (
    "ok",
    "date-error",
    "non-object",
    "double-error",
    "Player-error",
    "crown-error",
    "missing-string",
)


def classify_lines(raw_lines: DataFrame, default_clan: int | None = None) -> DataFrame:
    """Parse each ``line`` once, adding its validation ``status`` and the game columns.

    Types are checked strictly, without coercion: ``"13"`` is not a number and ``100.0`` is not an
    integer. Ranges and formats aren't validated. If ``default_clan`` is set, missing clan trophies
    are filled with it instead of rejecting the line, and ``defaulted`` flags those rows. ``line`` is
    retained only for rejected rows; all other columns pass through.
    """
    parsed = with_json_tokens(raw_lines, "line", REPORT_FIELD_TYPES)
    return (
        with_column_evaluated_once(
            parsed, "status", _status_column(clan_is_optional=default_clan is not None)
        )
        .withColumn("tokens", expr("IF(status = 'ok', tokens, NULL)"))
        .selectExpr(
            "* EXCEPT (line, tokens, as_expected)",
            "IF(status = 'ok', NULL, line) AS line",
            f"{token_string(_token_sql('date'))} AS date",
            f"{_side_struct_sql('', default_clan)} AS player1",
            f"{_side_struct_sql('2', default_clan)} AS player2",
            f"{_wrapped_int32_sql('crown')} AS crown1",
            f"{_wrapped_int32_sql('crown2')} AS crown2",
            f"{_token_sql('clanTr')} IS NULL OR {_token_sql('clanTr2')} IS NULL AS defaulted",
        )
    )


def _token_sql(key: str) -> str:
    return f"get(tokens, {list(REPORT_FIELD_TYPES).index(key)})"


def _status_column(clan_is_optional: bool) -> Column:
    def has_invalid_type(keys: list[str], *allowed_types: str) -> Column:
        tokens_sql = ", ".join(map(_token_sql, keys))
        allowed_sql = ", ".join(map(repr, allowed_types))
        return expr(
            f"exists(array({tokens_sql}), token -> {token_type('token')} NOT IN ({allowed_sql}))"
        )

    string_keys = [
        key for key, field_type in REPORT_FIELD_TYPES.items() if field_type == "string"
    ]
    clan_types = ["integer", "null"] if clan_is_optional else ["integer"]
    non_object_status = when(is_json_value("line"), "non-object").otherwise(
        "date-error"
    )
    return (
        when(col("as_expected"), "ok")
        .when(isnull("tokens"), non_object_status)
        .when(has_invalid_type(string_keys, "string", "null"), "date-error")
        .when(has_invalid_type(["deck", "deck2"], "integer", "float"), "double-error")
        .when(has_invalid_type(["clanTr", "clanTr2"], *clan_types), "Player-error")
        .when(has_invalid_type(["crown", "crown2"], "integer"), "crown-error")
        .when(has_invalid_type(string_keys, "string"), "missing-string")
        .otherwise("ok")
    )


def _wrapped_int32_sql(key: str) -> str:
    return (
        f"CAST(shiftright(shiftleft(CAST({_token_sql(key)} AS BIGINT), 32), 32) AS INT)"
    )


def _side_struct_sql(suffix: str, default_clan: int | None) -> str:
    player, cards, strength = (
        _token_sql(key + suffix) for key in ("player", "cards", "deck")
    )
    clan = _wrapped_int32_sql(f"clanTr{suffix}")
    if default_clan is not None:
        clan = f"coalesce({clan}, {default_clan:d})"
    return f"""struct(
        {token_string(player)} AS id,
        struct({token_string(cards)} AS cards, {token_double(strength)} AS strength) AS deck,
        {clan} AS clan_trophies)"""


def select_accepted_games(
    classified_lines: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the games from lines that passed validation."""
    return classified_lines.filter("status = 'ok'").selectExpr(
        *GAME_COLUMNS, *extra_columns
    )


def select_rejected_lines(
    classified_lines: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the original text of each rejected line with its rejection ``reason``."""
    return classified_lines.filter("status <> 'ok'").selectExpr(
        "seq", *extra_columns, "status AS reason", "line"
    )


def count_rejections_by_reason(rejected_lines: DataFrame) -> DataFrame:
    """Count rejected lines per ``reason``, in column ``n``."""
    return rejected_lines.groupBy("reason").agg(expr("count(*) AS n"))
