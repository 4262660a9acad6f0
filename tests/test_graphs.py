"""Check deck families, player pools, ratings and overlaps against pure-Python references."""

import datetime
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deckwise.operators import players, ratings
from deckwise.operators.overlap import player_overlap
from deckwise.plans import common_sql as sql
from deckwise.plans.cards import deck_families
from deckwise.plans.matchups import deck_ratings
from deckwise.plans.players import player_pools, player_ratings
from deckwise.scale.scratch import new_scratch_path, scratch_scope
from deckwise.scale.skew import MAX_GROUP_ROWS_KEY
from deckwise.sources.dataset import stored_games
from tests import brute_force
from tests.builders import Game, make_df, make_games_df
from tests.comparing import (
    assert_rows_equal,
    query_duckdb,
    collect_sorted_rows,
    count_shuffled_rows,
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_deck_families(spark, folder):
    _, sides = query_duckdb(folder, f"SELECT card_set, won FROM {sql.CARD_SIDES}")
    card_sets = {card_set for card_set, _ in sides}
    family_by_card_set = brute_force.connected_components(
        (cards, f"core {cards[:offset]}{cards[offset + 2 :]}")
        for cards in card_sets
        for offset in range(0, 16, 2)
    )
    sizes = Counter(family_by_card_set[cards] for cards in card_sets)
    game_counts = Counter(family_by_card_set[cards] for cards, _ in sides)
    win_counts = Counter(family_by_card_set[cards] for cards, won in sides if won)
    totals = {
        family: (family, sizes[family], game_counts[family], win_counts[family])
        for family in sizes
    }
    expected = [(cards, *totals[family_by_card_set[cards]]) for cards in card_sets]
    assert_rows_equal(deck_families(spark, folder), expected)


def test_player_pools(spark, folder):
    _, player_pairs = query_duckdb(folder, f"SELECT player1, player2 FROM {sql.GAMES}")
    pools = brute_force.connected_components(player_pairs)
    sizes = Counter(pools.values())
    game_counts = Counter(pools[player] for player, _ in player_pairs)
    assert_rows_equal(
        player_pools(spark, folder),
        [
            (player, pool, sizes[pool], game_counts[pool])
            for player, pool in pools.items()
        ],
    )


def test_disconnected_groups_and_self_matches_form_separate_pools(spark):
    player_pairs = [("b", ""), ("", "c"), ("b", ""), ("～", "🃏"), ("a", "a")]
    games = [
        Game(seq, player1=player1, player2=player2)
        for seq, (player1, player2) in enumerate(player_pairs)
    ]
    assert_rows_equal(
        players.find_player_pools(make_games_df(spark, games)),
        [
            *((player, "", 3, 3) for player in ("", "b", "c")),
            *((player, "～", 2, 1) for player in "～🃏"),
            ("a", "a", 1, 1),
        ],
    )


def test_deck_ratings(spark, folder):
    _, sides = query_duckdb(
        folder,
        f"SELECT deck, opposing_deck, won FROM {sql.SIDES} WHERE deck <> opposing_deck",
    )
    assert_rows_equal(
        deck_ratings(spark, folder), brute_force.bradley_terry(sides, iterations=20)
    )


def test_deck_ratings_do_not_shuffle_matchups_in_each_iteration(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MAX_GROUP_ROWS_KEY, 1000)
    rng, games, sides = random.Random(0), [], []
    pairs = [
        *combinations(range(200), 2),
        *((0, rare_deck) for rare_deck in range(200, 500)),
    ]
    for seq, pair in enumerate(pairs):
        (deck1, deck2), won = map(str, pair), rng.random() < 0.7
        games.append(Game(seq, cards1=deck1, cards2=deck2, crown1=3 if won else 1))
        sides += [(deck1, deck2, won), (deck2, deck1, not won)]
    games_df = make_games_df(spark, games)
    expected = brute_force.bradley_terry(sides, iterations=3)
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: assert_rows_equal(ratings.compute_deck_ratings(games_df, 3), expected),
    )
    assert 0 < shuffled_rows < 3 * len(pairs)


def test_player_ratings(spark, folder):
    _, sides = query_duckdb(
        folder, f"SELECT week, player, opponent, won FROM {sql.TIMELINES}"
    )
    assert_rows_equal(player_ratings(spark, folder), brute_force.weekly_elo(sides))


def test_player_ratings_match_reference_for_high_and_low_volume_weeks(spark, odd_dir):
    _, sides = query_duckdb(
        odd_dir, f"SELECT week, player, opponent, won FROM {sql.TIMELINES}"
    )
    ratings_df = ratings.compute_player_ratings(
        stored_games(spark, odd_dir), quiet_meetings=30
    )
    assert_rows_equal(ratings_df, brute_force.weekly_elo(sides))


@pytest.mark.parametrize(("quiet_meetings", "expected_steps"), [(50_000, 1), (6, 10)])
def test_player_ratings_batch_low_volume_weeks(
    spark, monkeypatch, quiet_meetings, expected_steps
):
    calls = []
    original_with_ratings = ratings._with_ratings

    def record_call(*args):
        calls.append(args)
        return original_with_ratings(*args)

    monkeypatch.setattr(ratings, "_with_ratings", record_call)
    games, sides = [], []
    for seq in range(60):
        week = datetime.date(1990, 1, 1) + datetime.timedelta(weeks=9 * seq)
        winner = f"p{seq % 25}"
        games.append(Game(seq, f"{week}T10:00:00Z", winner))
        sides += [(week, winner, "b", True), (week, "b", winner, False)]
    ratings_df = ratings.compute_player_ratings(
        make_games_df(spark, games), quiet_meetings
    )
    assert_rows_equal(ratings_df, brute_force.weekly_elo(sides))
    assert len(calls) == expected_steps


def make_deck_players_df(spark, players_by_deck: dict[str, set[str]]):
    pairs = [
        (deck, player)
        for deck, player_ids in players_by_deck.items()
        for player in player_ids
    ]
    return make_df(spark, pairs, "deck STRING, player STRING")


@pytest.mark.parametrize(
    ("busy_above", "hubs_per_crew"), [(1000, 8), (32, 8), (3, 2), (0, 1)]
)
def test_overlap_is_exact_for_any_skew_settings(spark, busy_above, hubs_per_crew):
    rng = random.Random(0)
    players_by_deck = {
        f"deck {deck_id}": {f"p{rng.randrange(150)}" for _ in range(rng.randrange(5))}
        | {
            bot
            for bot, probability in {"": 0.9, "b": 0.5, "c": 0.3}.items()
            if rng.random() < probability
        }
        for deck_id in range(200)
    }
    assert_rows_equal(
        player_overlap(
            make_deck_players_df(spark, players_by_deck), 5, busy_above, hubs_per_crew
        ),
        brute_force.top_player_overlaps(players_by_deck, k=5),
    )


@pytest.mark.parametrize("bots", [1, 12])
def test_overlap_avoids_all_pairs_join_on_bot_decks(spark, bots):
    deck_players_df = spark.range(100_000).selectExpr(
        "format_string('%06d', id) AS deck",
        f"explode(CAST(sequence(-{bots}L, -1) || array(id) AS ARRAY<STRING>)) AS player",
    )
    neighbor_counts = dict(
        collect_sorted_rows(
            player_overlap(deck_players_df).groupBy("other_deck").count()
        )
    )
    assert neighbor_counts == {
        f"0{deck}": 99_999 for deck in range(99_995, 100_000)
    } | {"099994": 5}


def test_overlap_with_varying_bot_sets_is_exact_and_does_not_materialize_pairs(spark):
    rng, materialized_rows = random.Random(0), {}
    for num_decks in (1000, 4000):
        players_by_deck = {
            f"deck {deck_id}": {f"bot {bot}" for bot in range(24) if rng.random() < 0.5}
            | {f"p{rng.randrange(num_decks)}" for _ in range(rng.randrange(3))}
            for deck_id in range(num_decks)
        }
        with scratch_scope(spark):
            overlap_df = player_overlap(
                make_deck_players_df(spark, players_by_deck),
                max_crew=18,
                block_decks=300,
            )
            if num_decks == 1000:
                assert_rows_equal(
                    overlap_df, brute_force.top_player_overlaps(players_by_deck, k=5)
                )
            files = Path(
                new_scratch_path(spark, "").removeprefix("file:")
            ).parent.rglob("*.parquet")
            materialized_rows[num_decks] = sum(
                pq.read_metadata(file).num_rows for file in files
            )
    assert (
        materialized_rows[4000] < 4.2 * materialized_rows[1000]
        and materialized_rows[4000] < 12 * 4000
    )
