"""Test ranking criteria, tie-breaking, top-k limits and the minimum games threshold."""

import pytest

from deckwise.operators import ranking
from deckwise.schemas import DECK_STATS
from tests.builders import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows

# The default min_games is 10: A (9 games) is excluded, while B and E are exactly at the threshold.
STATS = [
    ("A", 9, 9, 9, 9000, -9.0),
    ("B", 8, 10, 3, 100, 0.5),
    ("C", 16, 20, 3, 400, -0.25),
    ("D", 20, 50, 7, 400, -0.0),
    ("E", 0, 10, 10, 0, 0.0),
]
EXPECTED_TOP_THREE = {
    "ratio": "CBD",
    "victories": "DCB",
    "games": "DCE",
    "players": "EDC",
    "clanMax": "DCB",
    "strength": "CED",
}


@pytest.fixture
def stats(spark):
    return make_df(spark, STATS, DECK_STATS)


@pytest.mark.parametrize(("criterion", "decks"), EXPECTED_TOP_THREE.items())
def test_ties_are_broken_by_deck_descending(stats, criterion, decks):
    leaderboard_df = ranking.top_decks(stats, criterion, k=3)
    assert_rows_equal(leaderboard_df.select("rank", "deck"), enumerate(decks, 1))


def test_top_decks_all_criteria(stats):
    assert_rows_equal(
        ranking.top_decks_all_criteria(stats, k=3).select("criterion", "rank", "deck"),
        [
            (criterion, *entry)
            for criterion, decks in EXPECTED_TOP_THREE.items()
            for entry in enumerate(decks, 1)
        ],
    )


def test_leaderboard_includes_only_decks_meeting_min_games(stats):
    assert ranking.top_decks(stats).count() == 4
    assert collect_sorted_rows(ranking.top_decks(stats, min_games=9))[0][:2] == (1, "A")
    assert ranking.top_decks(stats, min_games=51).count() == 0


@pytest.mark.parametrize(
    "arguments", [{"criterion": "clanmax"}, {"criterion": ""}, {"k": 0}]
)
def test_invalid_arguments_raise(stats, arguments):
    with pytest.raises(ValueError, match="unknown criterion|at least 1"):
        ranking.top_decks(stats, **arguments)
