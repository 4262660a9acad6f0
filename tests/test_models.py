"""Evaluate the models on held-out games or against reference solutions."""

import random
from collections import Counter, defaultdict
from itertools import chain, islice

import numpy as np
import pytest

from deckwise import schemas
from deckwise.models.archetypes import deck_archetypes
from deckwise.models.recommender import recommend_decks
from deckwise.models.substitutes import card_substitutes
from deckwise.models.winner import card_effects, predict_winners
from deckwise.plans import common_sql as sql
from deckwise.plans import models
from deckwise.sources.dataset import card_catalog, league_games, stored_games
from tests.builders import Game, make_deck, make_df, make_games_df, make_edge_case_games
from tests.comparing import assert_rows_equal, query_duckdb, collect_sorted_rows


def coordinates(deck: str) -> np.ndarray:
    return np.bincount(
        [int(deck[offset : offset + 2]) for offset in range(0, 16, 2)], minlength=100
    )


def fit_l2_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize the log loss plus an L2 penalty of 10 * ||weights||^2 using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + 20 * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + 20 * weights
        )
    return weights


@pytest.mark.parametrize("dataset", ["data_dir", "odd_dir"])
def test_card_effects_converge_to_reference_solution(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    _, games = query_duckdb(
        dataset_dir,
        f"""SELECT deck, opposing_deck, gap, won FROM {sql.CARD_SIDES}
            WHERE side = 1 AND NOT drawn AND len({sql.deck_cards_sql("opposing_deck")}) = 8""",
    )
    deck_vectors, opponent_vectors = (
        np.array([coordinates(game[side]) for game in games]) for side in (0, 1)
    )
    features = np.column_stack(
        [deck_vectors - opponent_vectors, [game[2] for game in games]]
    )
    weights = fit_l2_logistic_regression(
        features, np.array([game[3] for game in games])
    )
    feature_names = {
        card: f"{card:02d}"
        for card in np.flatnonzero((deck_vectors + opponent_vectors).sum(0))
    }
    assert collect_sorted_rows(models.card_win_effects(spark, dataset_dir)) == [
        (
            name,
            np.count_nonzero(features[:, index]),
            pytest.approx(weights[index], abs=0.002),
        )
        for index, name in (feature_names | {100: "strength"}).items()
    ]


def test_card_effects_with_constant_features(spark):
    deck1 = make_deck(range(8))
    deck2 = make_deck(range(1, 9))
    games_df = make_games_df(
        spark, [Game(seq, cards1=deck1, cards2=deck2) for seq in range(50)]
    )
    expected_weight = fit_l2_logistic_regression(
        np.array([[1.0, -1.0, 1.0]] * 50), np.ones(50)
    )[0]
    effects = {
        name: (count, value)
        for name, count, value in collect_sorted_rows(card_effects(games_df))
    }
    assert effects["00"] == (50, pytest.approx(expected_weight, abs=0.002))
    assert effects["01"] == (0, 0)


def test_predictions_beat_random_baseline_on_held_out_games(spark, data_dir):
    _, expected = query_duckdb(
        data_dir,
        f"""SELECT seq, won FROM {sql.CARD_SIDES}
            WHERE side = 1 AND NOT drawn AND instant >= '2025-01-01'
              AND len({sql.deck_cards_sql("opposing_deck")}) = 8""",
    )
    predictions = collect_sorted_rows(models.predict_match_winner(spark, data_dir))
    assert [row[:2] for row in predictions] == sorted(expected)
    assert (
        -np.mean([np.log(prob if won else 1 - prob) for _, won, prob in predictions])
        <= 0.66
    )


def test_predictions_ignore_crowns_and_card_order_and_never_reach_zero_or_one(spark):
    game = Game(9000, cards1=make_deck(range(8)), cards2=make_deck(range(4, 12)))
    variants = [
        game,
        game._replace(seq=9001, crown1=0),
        game._replace(seq=9002, cards1=make_deck(reversed(range(8)))),
        game._replace(seq=9003, strength1=float("inf"), clan2=-(2**31)),
    ]
    predictions_df = predict_winners(
        make_games_df(spark, make_edge_case_games(300) + variants), models.TRAINING_CUT
    )
    *invariant_probs, outlier_prob = (
        prob for _, _, prob in collect_sorted_rows(predictions_df.filter("seq >= 9000"))
    )
    assert len(invariant_probs) == 3 and len(set(invariant_probs)) == 1
    assert 0 < outlier_prob < 1


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_archetype_clusters_are_compact_and_converged(spark, data_root, size):
    dataset_dir = f"{data_root}/{size}"
    assignments = collect_sorted_rows(models.deck_archetypes(spark, dataset_dir))
    _, card_set_counts = query_duckdb(
        dataset_dir, f"SELECT card_set, count(*) FROM {sql.CARD_SIDES} GROUP BY ALL"
    )
    assert [row[:2] for row in assignments] == sorted(card_set_counts)

    points = np.array([coordinates(row[0]) for row in assignments])
    labels, reported_distances = (
        np.array([row[column] for row in assignments]) for column in (2, 3)
    )
    assert set(labels) == set(range(12))
    centroids = np.array([points[labels == label].mean(0) for label in range(12)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert reported_distances == pytest.approx(
        distances[np.arange(len(points)), labels], abs=1e-6
    )
    assert np.mean(reported_distances <= distances.min(1) + 1e-9) >= 0.95
    assert reported_distances.sum() <= 0.8 * ((points - points.mean(0)) ** 2).sum()


@pytest.mark.parametrize("count", [1, 12])
def test_few_card_sets_each_get_their_own_archetype(spark, count):
    games = [Game(seq, cards1=make_deck(range(seq, seq + 8))) for seq in range(count)]
    archetypes_df = deck_archetypes(make_games_df(spark, games))
    assert_rows_equal(
        archetypes_df.select("archetype", "distance"),
        [(label, 0.0) for label in range(count)],
    )


def test_recommendations_beat_popularity_baseline(spark, data_root):
    dataset_dir = f"{data_root}/sf0.1"
    _, sides = query_duckdb(
        dataset_dir,
        f"SELECT player, deck, instant < '2025-01-01' FROM {sql.DATED_SIDES}",
    )
    train_pairs = {(player, deck) for player, deck, is_train in sides if is_train}
    test_pairs = {(player, deck) for player, deck, is_train in sides if not is_train}
    game_counts = Counter(deck for _, deck, is_train in sides if is_train)
    player_counts = Counter(deck for _, deck in train_pairs if game_counts[deck] >= 10)
    popular_decks = sorted(
        player_counts, key=lambda deck: (player_counts[deck], deck), reverse=True
    )

    recommendations = defaultdict(list)
    for player, *entry in collect_sorted_rows(
        models.recommend_decks(spark, dataset_dir)
    ):
        recommendations[player].append(entry)
    assert recommendations.keys() == {player for player, _ in train_pairs}
    hits = baseline_hits = 0
    for player, entries in recommendations.items():
        ranks, decks, scores = zip(*entries, strict=True)
        assert ranks == (1, 2, 3, 4, 5) and len(set(decks)) == 5
        assert list(scores) == sorted(scores, reverse=True)
        assert all(
            deck in player_counts and (player, deck) not in train_pairs
            for deck in decks
        )
        unplayed_decks = (
            deck for deck in popular_decks if (player, deck) not in train_pairs
        )
        baseline_hits += sum(
            (player, deck) in test_pairs for deck in islice(unplayed_decks, 5)
        )
        hits += sum((player, deck) in test_pairs for deck in decks)
    assert hits > 1.2 * baseline_hits


@pytest.mark.parametrize("common", [make_deck(range(8)), "malformed"])
def test_recommendations_are_limited_to_available_candidates(spark, common):
    games = [
        Game(1, player1="a", cards1=common, player2="", cards2=""),
        Game(2, player1="a", cards1="", player2="b", cards2=common),
        Game(3, player1="a", cards1=common, player2="c", cards2="rare"),
    ]
    recommendations_df = recommend_decks(make_games_df(spark, games), min_games=2)
    assert_rows_equal(
        recommendations_df.select("player", "deck"),
        [("", common), ("b", ""), ("c", ""), ("c", common)],
    )


def test_substitutes_recover_synthetic_card_roles(spark):
    rng = random.Random(0)

    def make_random_deck() -> str:
        """Build a deck from 8 consecutive roles out of 24, picking one of each role's 4 cards."""
        first_role = rng.randrange(24)
        return make_deck(
            (first_role + offset) % 24 * 4 + rng.randrange(4) for offset in range(8)
        )

    games_df = make_games_df(
        spark,
        [
            Game(seq, cards1=make_random_deck(), cards2=make_random_deck())
            for seq in range(3000)
        ],
    )
    catalog_df = make_df(
        spark, [("00", "Only named card", None, None, None)], schemas.CARD_CATALOG
    )
    substitutes = card_substitutes(games_df, catalog_df, k=3).collect()
    assert len(substitutes) == 96 * 3
    assert all(int(row.card) // 4 == int(row.substitute) // 4 for row in substitutes)
    assert {row.card for row in substitutes if row.substitute_name} == {
        "01",
        "02",
        "03",
    }


XFAIL_BELOW_BASELINE = pytest.mark.xfail(
    strict=True, reason="265 hits against 275 for the popular cards"
)


@pytest.mark.parametrize(
    "games", [league_games, pytest.param(stored_games, marks=XFAIL_BELOW_BASELINE)]
)
def test_substitutes_predict_held_out_swaps_better_than_popularity_baseline(
    spark, data_root, games
):
    dataset_dir = f"{data_root}/sf0.1"
    sides_sql = sql.CARD_SIDES.replace("stored_games", games.__name__)
    _, player_decks = query_duckdb(
        dataset_dir, f"SELECT DISTINCT player, cards, date < '2025' FROM {sides_sql}"
    )
    train_card_sets = {
        frozenset(cards) for _, cards, is_train in player_decks if is_train
    }
    train_sets_by_player = defaultdict(list)
    for player, cards, is_train in player_decks:
        if is_train:
            train_sets_by_player[player].append(set(cards))
    swaps = [
        (*(old_cards - set(cards)), *(set(cards) - old_cards))
        for player, cards, _ in player_decks
        if frozenset(cards) not in train_card_sets
        for old_cards in train_sets_by_player[player]
        if len(old_cards - set(cards)) == 1
    ]
    popular_cards = [
        card for card, _ in Counter(chain.from_iterable(train_card_sets)).most_common(6)
    ]
    baseline_hits = sum(
        added in [card for card in popular_cards if card != removed][:5]
        for removed, added in swaps
    )

    train_df = games(spark, dataset_dir).filter("date < '2025'")
    substitutes_df = card_substitutes(train_df, card_catalog(spark, dataset_dir))
    suggested_swaps = set(
        collect_sorted_rows(substitutes_df.select("card", "substitute"))
    )
    assert sum(swap in suggested_swaps for swap in swaps) > baseline_hits
