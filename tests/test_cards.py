"""Test card set parsing, formatting and expansion."""

from itertools import combinations

from deckwise.functions.cards import (
    format_card_set,
    with_card_set,
    explode_combinations,
    explode_cards,
)
from tests.builders import EDGE_CASE_DECKS, make_deck, make_df
from tests.comparing import assert_rows_equal

CARDS = [0, 1, 10, 11, 50, 95, 98, 99]


def make_card_sets_df(spark, decks):
    return with_card_set(make_df(spark, zip(decks), "deck STRING"))


def test_valid_deck_requires_eight_distinct_two_digit_cards(spark):
    duplicate_card_decks = [
        make_deck([*CARDS[:second], CARDS[first], *CARDS[second + 1 :]])
        for first, second in combinations(range(8), 2)
    ]
    malformed_decks = [
        make_deck(CARDS) + "\n",
        "٠" + make_deck(CARDS)[1:],
        "+" + make_deck(CARDS)[1:],
    ]
    decks_df = make_card_sets_df(
        spark,
        [
            make_deck(CARDS[::-1]),
            *EDGE_CASE_DECKS,
            *duplicate_card_decks,
            *malformed_decks,
        ],
    )
    assert_rows_equal(
        decks_df.select(format_card_set("card_set")), [(make_deck(CARDS),)]
    )


def test_explode_combinations_returns_all_subsets(spark):
    subsets_df = explode_combinations(
        make_card_sets_df(spark, [make_deck(CARDS)]), range(1, 9)
    )
    assert_rows_equal(
        subsets_df.select(format_card_set("combination")),
        [
            (make_deck(subset),)
            for size in range(1, 9)
            for subset in combinations(CARDS, size)
        ],
    )


def test_explode_cards_pairs_each_card_with_remaining_cards(spark):
    exploded_df = explode_cards(make_df(spark, [(1000799,), (100,)], "card_set BIGINT"))
    assert_rows_equal(
        exploded_df.select("card", format_card_set("rest")),
        [(0, "0799"), (7, "0099"), (99, "0007"), (0, "")],
    )
