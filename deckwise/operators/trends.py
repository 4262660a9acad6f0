"""Deck trends over time. Games with unparseable dates are excluded.

All window functions run on rows pre-aggregated by day or week, so window size is bounded by the
date range rather than by a deck's popularity.
"""

from pyspark.sql import DataFrame

from deckwise.functions.expressions import exprs
from deckwise.operators.ranking import (
    DEFAULT_LEADERBOARD_SIZE,
    MIN_GAMES,
    leaderboard_sort_order,
)
from deckwise.operators.sides import explode_sides_by_period
from deckwise.operators.stats import compute_partial_stats, compute_win_counts
from deckwise.scale.top import top_k_per_group


def compute_leaderboard_movers(
    games: DataFrame, k: int = DEFAULT_LEADERBOARD_SIZE, min_games: int = MIN_GAMES
) -> DataFrame:
    """Compare each week's win-ratio leaderboard with the previous calendar week's."""
    # Sort ineligible decks last instead of dropping them, so weeks with no eligible deck still appear.
    weekly_ratios = compute_win_counts(
        explode_sides_by_period(games, "week"), ["week", "deck"]
    ).selectExpr(
        "week", "deck", f"IF(games >= {min_games:d}, victories / games, NULL) AS ratio"
    )
    return (
        top_k_per_group(weekly_ratios, leaderboard_sort_order("ratio"), k, per=["week"])
        .selectExpr("*", "explode(array(true, false)) AS own")
        .selectExpr(
            "IF(own, week, date_add(week, 7)) AS week",
            "deck",
            "own",
            "IF(ratio IS NULL, NULL, rank) AS place",
        )
        .selectExpr("*", "bool_or(own) OVER (PARTITION BY week) AS week_was_played")
        .filter("week_was_played AND place IS NOT NULL")
        .groupBy("week", "deck")
        .agg(
            *exprs(
                "max(IF(own, place, NULL)) AS rank",
                "max(IF(own, NULL, place)) AS previous_rank",
            )
        )
        .selectExpr(
            "*",
            """CASE WHEN previous_rank IS NULL THEN 'new'
                    WHEN rank IS NULL THEN 'out'
                    WHEN rank < previous_rank THEN 'up'
                    WHEN rank > previous_rank THEN 'down'
                    ELSE 'same' END AS movement""",
        )
    )


def compute_rolling_deck_stats(games: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the five statistics over the trailing ``window_days`` for each day a deck was played.

    The distinct player count is an exact running sum, so no sets are needed: a player adds +1 on
    each active day, and -1 when that day leaves the window or on their next active day, whichever
    comes first.
    """
    partial_stats = compute_partial_stats(
        explode_sides_by_period(games, "day"), ["deck", "day"]
    ).selectExpr(
        "*",
        f"""least(lead(day) OVER (PARTITION BY deck, player ORDER BY day),
                  date_add(day, {window_days:d})) AS last_counted""",
    )
    daily_stats = (
        partial_stats.selectExpr(
            "* EXCEPT (day)",
            "stack(2, day, 1, last_counted, -1) AS (day, player_change)",
        )
        .groupBy("deck", "day")
        .agg(
            *exprs(
                "sum(player_change) AS player_change",
                "sum(victories) FILTER (WHERE player_change = 1) AS victories",
                "sum(games) FILTER (WHERE player_change = 1) AS games",
                "max(clan_max) FILTER (WHERE player_change = 1) AS clan_max",
                "sum(winning_gap) FILTER (WHERE player_change = 1) AS winning_gap",
            )
        )
    )
    window_spec = "PARTITION BY deck ORDER BY day"
    rolling_window = f"OVER ({window_spec} RANGE {window_days - 1:d} PRECEDING)"
    return (
        daily_stats.selectExpr(
            "deck",
            "day",
            f"sum(victories) {rolling_window} AS victories",
            f"sum(games) {rolling_window} AS games",
            f"sum(player_change) OVER ({window_spec}) AS players",
            f"max(clan_max) {rolling_window} AS clan_max",
            f"sum(winning_gap) {rolling_window} / sum(games) {rolling_window} AS strength",
            "games IS NOT NULL AS played",
        )
        .filter("played")
        .drop("played")
    )


def compute_weekly_diversity(games: DataFrame) -> DataFrame:
    """Compute deck diversity and concentration metrics per week.

    Decks are grouped by game count first, so a week with n sides has fewer than ``sqrt(2 * n)``
    rows to sort.
    """
    game_count_histogram = (
        compute_win_counts(explode_sides_by_period(games, "week"), ["week", "deck"])
        .selectExpr(
            "week", "games", "week = min(week) OVER (PARTITION BY deck) AS is_new"
        )
        .groupBy("week", "games")
        .agg(*exprs("count(*) AS decks", "count_if(is_new) AS new_decks"))
        .selectExpr(
            "*",
            "sum(games * decks) OVER (PARTITION BY week) AS sides",
            """sum(games * decks) OVER (PARTITION BY week ORDER BY games DESC) - games * decks
               AS sides_above""",
        )
    )
    decks_for_half_sql = (
        "least(decks, greatest(0, ceil((sides / 2 - sides_above) / games)))"
    )
    return game_count_histogram.groupBy("week", "sides").agg(
        *exprs(
            "sum(decks) AS decks",
            "sum(new_decks) AS new_decks",
            "max(games) / sides AS top_share",
            f"sum({decks_for_half_sql}) AS decks_for_half",
            "pow(sides, 2) / sum(decks * pow(games, 2)) AS effective_decks",
        )
    )


def compute_deck_retention(games: DataFrame) -> DataFrame:
    """Compute weekly retention of (player, deck) pairs, in cohorts by week of first use."""
    return (
        explode_sides_by_period(games, "week")
        .select("player", "deck", "week")
        .distinct()
        .selectExpr("week", "min(week) OVER (PARTITION BY player, deck) AS cohort_week")
        .selectExpr(
            "cohort_week",
            "CAST(datediff(week, cohort_week) div 7 AS INT) AS weeks_later",
        )
        .groupBy("cohort_week", "weeks_later")
        .count()
        .selectExpr(
            "cohort_week",
            "weeks_later",
            "max(count) OVER (PARTITION BY cohort_week) AS adoptions",
            "count AS active",
        )
        .selectExpr("*", "active / adoptions AS retention")
    )
