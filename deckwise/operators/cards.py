"""Statistics for single cards, card pairs and card sets. Malformed decks are excluded.

Card ids have two digits, which bounds every table keyed by card at 100 rows and by pair at 10,000.
The window functions here run only over such tables.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, explode, expr

from deckwise.functions.cards import (
    DECK_SIZE,
    NUM_CARD_IDS,
    decode_card_set,
    format_card,
    format_card_set,
    with_card_set,
    explode_cards,
)
from deckwise.functions.expressions import exprs
from deckwise.operators.sides import (
    compute_outcomes,
    explode_sides,
    explode_sides_by_period,
)
from deckwise.operators.stats import (
    WIN_COUNT_MERGE_AGGS,
    merge_partial_stats,
    merge_win_counts,
    finalize_stats,
    compute_partial_stats,
    compute_win_counts,
)
from deckwise.schemas import STATISTICS


def _filter_valid_card_ids(catalog: DataFrame) -> DataFrame:
    return catalog.filter(r"card RLIKE r'\A[0-9]{2}\z'")


def collect_catalog(catalog: DataFrame) -> dict[int, Row]:
    """Collect the catalog into a dict by card id. Ids are unique, so this is at most 100 rows."""
    return {
        int(entry.card): entry for entry in _filter_valid_card_ids(catalog).collect()
    }


def with_card_name(
    df: DataFrame, catalog: DataFrame, card_col: str = "card"
) -> DataFrame:
    """Add ``<card_col>_name``, null for an unknown card. At most 100 names are broadcast."""
    names = _filter_valid_card_ids(catalog).selectExpr(
        f"card AS {card_col}", f"card_name AS {card_col}_name"
    )
    return df.join(broadcast(names), card_col, "left")


def card_set_counts(games: DataFrame) -> DataFrame:
    """Count ``victories`` and ``games`` per encoded ``card_set``."""
    return compute_win_counts(with_card_set(explode_sides(games)), ["card_set"])


def card_set_tallies(games: DataFrame) -> DataFrame:
    """Compute partial aggregates per encoded ``card_set`` and player."""
    return compute_partial_stats(with_card_set(explode_sides(games)), ["card_set"])


def card_set_stats(games: DataFrame) -> DataFrame:
    """Compute ``STATISTICS`` per card set, plus its number of distinct orderings (``spellings``)."""
    ordering_counts = (
        with_card_set(explode_sides(games).select("deck").distinct())
        .groupBy("card_set")
        .agg(expr("count(*) AS spellings"))
    )
    return (
        finalize_stats(card_set_tallies(games), ["card_set"])
        .join(ordering_counts, "card_set")
        .select(format_card_set("card_set").alias("card_set"), "spellings", *STATISTICS)
    )


def card_stats(games: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute ``STATISTICS`` per card, with its name and the ``share`` of sides that use it."""
    by_player = merge_partial_stats(
        explode_cards(card_set_tallies(games)), ["card", "player"]
    )
    stats = finalize_stats(by_player, ["card"]).withColumn("card", format_card("card"))
    return with_card_name(stats, catalog).selectExpr(
        "card",
        "card_name",
        *STATISTICS,
        f"games / (sum(games) OVER () / {DECK_SIZE}) AS share",
    )


def card_pair_counts(set_counts: DataFrame) -> DataFrame:
    """Count ``victories`` and ``games`` for each co-occurring pair ``card_a <= card_b``.

    Rows where ``card_a = card_b`` hold the counts of that single card.
    """
    pairs = (
        set_counts.withColumn("cards", decode_card_set("card_set"))
        .selectExpr("*", "explode(cards) AS card_a")
        .selectExpr("*", "explode(cards) AS card_b")
    )
    return merge_win_counts(pairs.filter("card_a <= card_b"), ["card_a", "card_b"])


def pair_synergy(games: DataFrame) -> DataFrame:
    """Measure how much more often two cards are played (``lift``) and win (``synergy``) together."""
    single_card_exprs = [
        f"max(IF(card_a = card_b, {expression}, NULL)) OVER (PARTITION BY card_{suffix}) AS {name}_{suffix}"
        for suffix in "ab"
        for name, expression in (
            ("sides", "double(games)"),
            ("ratio", "victories / games"),
        )
    ]
    return (
        card_pair_counts(card_set_counts(games))
        .selectExpr(
            "*", f"sum(IF(card_a = card_b, games, 0)) OVER () / {DECK_SIZE} AS sides"
        )
        .selectExpr("*", *single_card_exprs)
        .filter("card_a < card_b")
        .select(
            format_card("card_a").alias("card_a"),
            format_card("card_b").alias("card_b"),
            *exprs(
                "games",
                "victories",
                "games * sides / (sides_a * sides_b) AS lift",
                "try_divide(victories / games, (ratio_a + ratio_b) / 2) AS synergy",
            ),
        )
    )


def weekly_card_trends(games: DataFrame) -> DataFrame:
    """Compute each card's weekly games, wins and usage share, plus its previous week's share.

    ``previous_share`` is 0 if only other cards were played that week, and null if none were.
    """
    sides = with_card_set(explode_sides_by_period(games, "week"))
    weekly_counts = compute_win_counts(
        sides.withColumn("card", explode(decode_card_set("card_set"))), ["week", "card"]
    )
    # Duplicate each row into the following week, so that a window partitioned by week covers both
    # the current and the previous week's counts.
    return (
        weekly_counts.selectExpr("*", "explode(array(true, false)) AS own")
        .withColumn("week", expr("IF(own, week, date_add(week, 7))"))
        .selectExpr(
            "*",
            f"sum(IF(own, games, NULL)) OVER (PARTITION BY week) / {DECK_SIZE} AS sides",
            f"sum(IF(own, NULL, games)) OVER (PARTITION BY week) / {DECK_SIZE} AS previous_sides",
            "sum(IF(own, 0, games)) OVER (PARTITION BY week, card) AS previous_games",
        )
        .filter("own")
        .select(
            "week",
            format_card("card").alias("card"),
            *exprs(
                "games",
                "victories",
                "games / sides AS share",
                "previous_games / previous_sides AS previous_share",
            ),
        )
    )


def card_counters(games: DataFrame) -> DataFrame:
    """Compute the head-to-head record of each card against each opposing card.

    Wins are pre-aggregated map-side into at most 10,000 pairs per task, and losses are derived from
    the reversed pair, so individual games are never shuffled.
    """
    outcomes = with_card_set(compute_outcomes(games), "winner_deck", "winner_set")
    wins = (
        with_card_set(outcomes, "loser_deck", "loser_set")
        .select(
            decode_card_set("winner_set").alias("winners"),
            decode_card_set("loser_set").alias("losers"),
        )
        .selectExpr("explode(winners) AS winner", "losers")
        .selectExpr("winner", "explode(losers) AS loser")
        .groupBy("winner", "loser")
        .agg(expr("count(*) AS games"))
    )
    symmetric_pairs = wins.selectExpr(
        "games",
        "stack(2, winner, loser, games, loser, winner, 0L) AS (card, opposing_card, victories)",
    )
    return merge_win_counts(symmetric_pairs, ["card", "opposing_card"]).select(
        format_card("card").alias("card"),
        format_card("opposing_card").alias("opposing_card"),
        *exprs("games", "victories", "victories / games AS ratio"),
    )


def cost_profile(games: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate usage and wins by deck ``total_cost`` (null if any cost is unknown) and spell count."""
    entries_by_id = collect_catalog(catalog)
    entries = [entries_by_id.get(card_id) for card_id in range(NUM_CARD_IDS)]
    costs = [
        "NULL" if not entry or entry.cost is None else str(entry.cost)
        for entry in entries
    ]
    spell_flags = ["1" if entry and entry.kind == "spell" else "0" for entry in entries]

    def deck_sum_sql(values: list[str], zero_value: str) -> str:
        return f"aggregate(cards, {zero_value}, (sum, card) -> sum + array({', '.join(values)})[card])"

    return (
        card_set_counts(games)
        .withColumn("cards", decode_card_set("card_set"))
        .selectExpr(
            "*",
            f"{deck_sum_sql(costs, '0L')} AS total_cost",
            f"{deck_sum_sql(spell_flags, '0')} AS spells",
        )
        .groupBy("total_cost", "spells")
        .agg(*exprs(*WIN_COUNT_MERGE_AGGS, "count(*) AS card_sets"))
        .select("total_cost", "spells", "games", "victories", "card_sets")
    )
