"""Check deck statistics and calendar periods against hand-computed values."""

from datetime import date

import pytest

from deckwise.functions.dates import period_start, with_period_columns
from deckwise.operators import stats
from tests.builders import Game, make_df, make_games_df
from tests.comparing import assert_rows_equal

# Game 2 is a draw and game 3 a mirror match. Z never wins; N wins only with negative trophies.
GAMES = [
    Game(1, "2024-12-29T10:00:00Z", "a", "X", 13.0, 100, 3, "b", "Y", 12.0, 900, 1),
    Game(2, "2024-12-30T10:00:00Z", "a", "X", 13.0, 500, 1, "c", "Y", 13.5, 200, 1),
    Game(3, "2025-01-01T10:00:00Z", "d", "X", 11.0, 300, 2, "a", "X", 13.0, 800, 0),
    Game(4, "2025-01-06T10:00:00Z", "e", "Z", 10.0, 700, 0, "b", "Y", 12.5, 150, 2),
    Game(5, "2025-01-06T11:00:00Z", "f", "N", 9.0, -5, 1, "e", "Z", 10.0, 700, 0),
]


def test_deck_stats(spark):
    assert_rows_equal(
        stats.deck_stats(make_games_df(spark, GAMES)),
        [
            ("N", 1, 1, 1, 0, -1.0),
            ("X", 2, 4, 2, 300, -0.25),
            ("Y", 2, 3, 2, 200, 1.0),
            ("Z", 0, 2, 1, 0, 0.0),
        ],
    )


def test_strength_per_win_is_null_without_wins(spark):
    assert_rows_equal(
        stats.strength_per_win(make_games_df(spark, GAMES)).select(
            "deck", "strength_per_win"
        ),
        [("N", -1.0), ("X", -0.5), ("Y", 1.5), ("Z", None)],
    )


def test_weeks_span_months_and_undated_games_count_only_in_overall_grain(spark):
    games_df = make_games_df(spark, [*GAMES, Game(6, "unknown", "g", "X", crown1=0)])
    assert_rows_equal(
        stats.compute_deck_stats_all_grains(games_df).filter("deck = 'X'").drop("deck"),
        [
            ("all", None, 2, 5, 3, 300, -0.2),
            ("week", date(2024, 12, 23), 1, 1, 1, 100, 1.0),
            ("week", date(2024, 12, 30), 1, 3, 2, 300, -2 / 3),
            ("month", date(2024, 12, 1), 1, 2, 1, 100, 0.5),
            ("month", date(2025, 1, 1), 1, 2, 2, 300, -1.0),
        ],
    )


def test_only_strict_iso_timestamps_are_parsed(spark):
    expected_days = {
        "2024-12-31T23:30:00-01:00": date(2025, 1, 1),
        "2025-01-01T00:30:00.123456+01:00": date(2024, 12, 31),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
        "1500-03-01T00:00:00Z": date(1500, 3, 1),
        "2024-02-29T00:00:00Z": date(2024, 2, 29),
        "2025-01-01T18:00:59.9+18:01": date(2024, 12, 31),
        "2025-01-01T00:01:00-23:59": date(2025, 1, 2),
    }
    invalid_timestamps = [
        *(
            "",
            "2025-01-01",
            "2025-01-01T10:00:00",
            "2025-01-01 10:00:00Z",
            "2025-01-01t10:00:00z",
        ),
        *("2025-02-29T10:00:00Z", "2025-01-01T24:00:00Z", "2025-01-01T10:00:60Z"),
        *("2025-13-01T10:00:00Z", "2025-01-00T10:00:00Z", "2025-01-01T10:00:00+01:60"),
        *(
            " 2025-01-01T10:00:00Z",
            "2025-01-01T10:00:00Z\n",
            "2025-01-01T10:00:00.1234567Z",
        ),
        *(
            "2025-01-01T10:00:00+0100",
            "2025-01-01T10:00:00+24:00",
            "２025-01-01T10:00:00Z",
        ),
    ]
    expected_days |= dict.fromkeys(invalid_timestamps)
    assert_rows_equal(
        with_period_columns(make_df(spark, zip(expected_days), "date STRING"), "day"),
        expected_days.items(),
    )


def test_unknown_grain_raises():
    with pytest.raises(ValueError, match="unknown grain"):
        period_start("instant", "year")
