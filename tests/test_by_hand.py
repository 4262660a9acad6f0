"""Test trends, matchups and player histories against hand-computed results for a few games."""

from datetime import date, datetime

import pytest

from deckwise.operators import matchups, players, trends
from deckwise.operators.ownership import recommend_buildable_decks
from deckwise.plans.players import BUILDABLE_DECKS_SQL
from deckwise.sources.dataset import stored_games
from tests.builders import Game, make_deck, make_games_df
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows

# Games fall in weeks 1, 2 and 4; week 3 is empty. Game 3 is a draw, and game 6 is a mirror match.
GAMES = [
    Game(1, "2025-01-06T10:00:00Z", "a", "X", 13.0, 100, 3, "b", "Y", 12.0, 200, 0),
    Game(2, "2025-01-07T10:00:00Z", "a", "X", 13.0, 150, 2, "c", "Y", 13.25, 300, 1),
    Game(3, "2025-01-12T10:00:00Z", "b", "Y", 12.0, 200, 1, "a", "Z", 11.0, 120, 1),
    Game(4, "2025-01-13T10:00:00Z", "c", "Y", 12.0, 300, 2, "a", "X", 13.125, 100, 0),
    Game(5, "2025-01-14T10:00:00Z", "a", "X", 12.0, 100, 0, "b", "Y", 12.0, 250, 1),
    Game(6, "2025-01-27T10:00:00Z", "a", "X", 12.5, 110, 1, "c", "X", 12.25, 300, 0),
]
FIRST = date(2025, 1, 6)
SECOND = date(2025, 1, 13)
FOURTH = date(2025, 1, 27)


@pytest.fixture(scope="module")
def games(spark):
    return make_games_df(spark, GAMES)


def test_leaderboard_movers(games):
    assert_rows_equal(
        trends.compute_leaderboard_movers(games, min_games=1),
        [
            (FIRST, "Z", 1, None, "new"),
            (FIRST, "X", 2, None, "new"),
            (FIRST, "Y", 3, None, "new"),
            (SECOND, "Y", 1, 3, "up"),
            (SECOND, "X", 2, 2, "same"),
            (SECOND, "Z", None, 1, "out"),
            (FOURTH, "X", 1, None, "new"),
        ],
    )


def test_rolling_stats_use_seven_day_window(games):
    assert_rows_equal(
        trends.compute_rolling_deck_stats(games).filter("deck = 'X'").drop("deck"),
        [
            (date(2025, 1, 6), 1, 1, 1, 100, 1.0),
            (date(2025, 1, 7), 2, 2, 1, 150, 0.375),
            (date(2025, 1, 13), 1, 2, 1, 150, -0.125),
            (date(2025, 1, 14), 0, 2, 1, 0, 0.0),
            (date(2025, 1, 27), 1, 2, 2, 110, 0.125),
        ],
    )


def test_weekly_diversity(games):
    assert_rows_equal(
        trends.compute_weekly_diversity(games),
        [
            (FIRST, 6, 3, 3, 0.5, 1, 36 / 14),
            (SECOND, 4, 2, 0, 0.5, 1, 2.0),
            (FOURTH, 2, 1, 0, 1.0, 1, 1.0),
        ],
    )


def test_deck_retention(games):
    first_cohort = [
        (FIRST, 0, 4, 4, 1.0),
        (FIRST, 1, 4, 3, 0.75),
        (FIRST, 3, 4, 1, 0.25),
    ]
    assert_rows_equal(
        trends.compute_deck_retention(games), [*first_cohort, (FOURTH, 0, 1, 1, 1.0)]
    )


def test_matchups_and_counters(games):
    assert_rows_equal(
        matchups.matchups(games),
        [("X", "Y", 4, 2, 2, 0, 1.875 / 4), ("Y", "Z", 1, 0, 1, 1, 1.0)],
    )
    assert_rows_equal(
        matchups.best_counters(games, min_games=1),
        [
            ("X", 1, "Y", 4, 2),
            ("Y", 1, "Z", 1, 1),
            ("Y", 2, "X", 4, 2),
            ("Z", 1, "Y", 1, 0),
        ],
    )


def test_outcomes_by_gap_and_draw_rule_impact(games):
    assert_rows_equal(
        matchups.outcomes_by_gap(games),
        [(0.25, 2, 1, 1, 0, 0.5), (1.0, 3, 1, 1, 1, 1 / 3)],
    )
    assert_rows_equal(
        matchups.draw_rule_impact(games, min_games=1),
        [("X", 3, 0, 3, 0.5, 0.5), ("Y", 2, 1, 2, 0.4, 0.5), ("Z", 0, 1, 0, 1.0, 0.5)],
    )


def test_win_streaks_and_deck_usage_streaks(games):
    assert_rows_equal(
        players.find_longest_win_streaks(games),
        [("a", 3, 1, 3, "X"), ("b", 1, 5, 5, "Y"), ("c", 1, 4, 4, "Y")],
    )
    assert_rows_equal(
        players.find_deck_usage_streaks(games).filter("player = 'a'").drop("player"),
        [
            (1, "X", datetime(2025, 1, 6, 10), datetime(2025, 1, 7, 10), 2, 2, "Z"),
            (2, "Z", datetime(2025, 1, 12, 10), datetime(2025, 1, 12, 10), 1, 1, "X"),
            (3, "X", datetime(2025, 1, 13, 10), datetime(2025, 1, 27, 10), 3, 1, None),
        ],
    )


def test_win_ratio_lift_uses_players_other_decks_as_baseline(games):
    # With a prior of two games at a 50% win ratio, a wins 2 of 3 without X and 4 of 7 without Z;
    # b wins 1 of 2 without Y; c wins 2 of 4 without X and 1 of 3 without Y.
    expected = {"X": (5 * 2 / 3 + 2 / 4) / 6, "Y": (3 / 2 + 2 / 3) / 5, "Z": 4 / 7}
    lift_df = players.compute_deck_win_ratio_lift(games, min_games=1, prior_games=2)
    assert dict(
        collect_sorted_rows(lift_df.select("deck", "expected_ratio"))
    ) == pytest.approx(expected)
    assert dict(collect_sorted_rows(lift_df.select("deck", "edge")))[
        "Z"
    ] == pytest.approx(3 / 7)


def test_win_farming_applies_thresholds_and_ignores_self_matches(spark):
    wins = {
        ("nine", "v"): 9,
        ("ten", "v"): 10,
        ("self", "self"): 10,
        ("ten", "ten"): 50,
    }
    wins |= {("quarter", "v"): 10, ("less", "v"): 10, ("less", "w"): 1}
    wins |= {(player, f"o{i}"): 1 for player in ("quarter", "less") for i in range(30)}
    player_pairs = [pair for pair, count in wins.items() for _ in range(count)]
    games = make_games_df(
        spark,
        [
            Game(seq, player1=winner, player2=loser)
            for seq, (winner, loser) in enumerate(player_pairs)
        ],
    )
    expected = [("quarter", "v", 10, 0.25), ("ten", "v", 10, 1.0)]
    assert collect_sorted_rows(players.detect_win_farming(games)) == expected
    assert collect_sorted_rows(players.detect_win_farming(games, min_wins=9)) == [
        ("nine", "v", 9, 1.0),
        *expected,
    ]


def test_recommends_only_unplayed_decks_with_owned_cards_and_enough_games(spark):
    low_deck = make_deck(range(8))
    high_deck = make_deck([*range(2, 9), 99])
    middle_deck = make_deck(range(1, 9))
    games = [
        Game(1, player1="", cards1=low_deck, player2="", cards2=high_deck),
        Game(
            2,
            player1="b",
            cards1=middle_deck,
            player2="c",
            cards2=make_deck(range(8, 0, -1)),
        ),
        Game(3, player1="b", cards1=low_deck, player2="c", cards2="not a deck"),
    ]
    assert collect_sorted_rows(
        recommend_buildable_decks(make_games_df(spark, games), min_games=2)
    ) == [("", 1, middle_deck, 1, 2)]


def test_buildable_decks_are_independent_of_tier_size(spark, odd_dir):
    tiered_df = recommend_buildable_decks(stored_games(spark, odd_dir), first_tier=16)
    assert_matches_sql(tiered_df, odd_dir, BUILDABLE_DECKS_SQL)
