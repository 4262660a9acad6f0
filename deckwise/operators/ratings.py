"""Opponent-adjusted ratings for decks and players.

Both models first aggregate games into head-to-head counts (meetings) and materialize the ratings
after every step. Spark broadcasts the materialized player ratings while their measured size allows,
and otherwise uses a shuffle join that splits skewed partitions. For decks, see ``bradley_terry``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, unix_date

from deckwise.functions.expressions import exprs, empty_dataframe
from deckwise.operators.bradley_terry import fit_ratings
from deckwise.operators.matchups import matchups
from deckwise.operators.sides import with_game_period, compute_outcomes
from deckwise.scale.scratch import materialize
from deckwise.scale.skew import with_join_hint, get_max_group_rows

# Weekly Elo update for n games: WEEKLY_GAIN * (actual - expected wins) / (n + DAMPING_GAMES).
START_RATING = 1500
TENFOLD_ODDS_GAP = 400
WEEKLY_GAIN = 200
DAMPING_GAMES = 5

_WEEKLY_RATINGS = "player STRING, week DATE, games BIGINT, rating DOUBLE"
_STEPS_PER_SNAPSHOT = 8


def compute_deck_ratings(games: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute Bradley-Terry ratings for decks, excluding mirror matches.

    All decks start at 1 and are updated simultaneously in each iteration. Each gets one extra win
    and loss against a rating of 1, which keeps unbeaten and winless decks finite. See Hunter, "MM
    algorithms for generalized Bradley-Terry models", Annals of Statistics 32, 2004.
    """
    return fit_ratings(
        matchups(games), iterations, get_max_group_rows(games.sparkSession)
    )


def compute_player_ratings(games: DataFrame, quiet_meetings: int = 50_000) -> DataFrame:
    """Compute each player's Elo rating after every week they played, excluding self-matches.

    All games in a week use the ratings from the start of that week, so a high-volume week is
    processed in parallel as one batch. Consecutive low-volume weeks with at most ``quiet_meetings``
    meetings in total are batched into a single task, with the same result. Each batch materializes
    ratings only for the players who played in it.
    """
    weekly_games = with_game_period(games, "week").filter("player1 <> player2")
    meetings = compute_outcomes(weekly_games).groupBy("week", "winner", "loser").count()
    meetings = materialize(
        meetings.hint("rebalance", "week").sortWithinPartitions("week")
    )

    history = recent_ratings = empty_dataframe(games.sparkSession, _WEEKLY_RATINGS)
    for batch_number, (first_week, last_week) in enumerate(
        _plan_week_batches(meetings, quiet_meetings), 1
    ):
        batch_filter = f"week BETWEEN date_from_unix_date({first_week}) AND date_from_unix_date({last_week})"
        update_ratings = (
            _update_ratings_for_week
            if first_week == last_week
            else _update_ratings_in_single_task
        )
        batch_ratings = materialize(
            update_ratings(_with_ratings(meetings.filter(batch_filter), recent_ratings))
        )
        history = history.union(batch_ratings)
        recent_ratings = recent_ratings.union(batch_ratings)
        if batch_number % _STEPS_PER_SNAPSHOT == 0:
            recent_ratings = materialize(_get_latest_ratings(recent_ratings))
    return history


def _plan_week_batches(meetings: DataFrame, max_rows: int) -> list[tuple[int, int]]:
    """Return each batch's first and last Monday. Multi-week batches have at most ``max_rows``."""
    batches, batch_rows = [], 0
    for week, week_rows in sorted(
        meetings.groupBy(unix_date("week")).count().collect()
    ):
        batch_rows += week_rows
        if batches and batch_rows <= max_rows:
            batches[-1] = (batches[-1][0], week)
        else:
            batches.append((week, week))
            batch_rows = week_rows
    return batches


def _get_latest_ratings(ratings: DataFrame) -> DataFrame:
    latest_aggs = (
        max_by(name, "week").alias(name) for name in ("week", "games", "rating")
    )
    return ratings.groupBy("player").agg(*latest_aggs)


def _with_ratings(meetings: DataFrame, earlier: DataFrame) -> DataFrame:
    """Add the winner's and loser's ratings as of the start of the batch."""
    players = meetings.selectExpr("explode(array(winner, loser)) AS player").distinct()
    prior_ratings = earlier.join(players, "player", "semi")
    latest_ratings = with_join_hint(
        materialize(_get_latest_ratings(prior_ratings).select("player", "rating"))
    )
    for role in ("winner", "loser"):
        meetings = meetings.join(
            latest_ratings.toDF(role, f"{role}_rating"), role, "left"
        )
    return meetings.fillna(START_RATING, ["winner_rating", "loser_rating"])


def _update_ratings_for_week(meetings: DataFrame) -> DataFrame:
    odds_expr = f"pow(10, (winner_rating - loser_rating) / {TENFOLD_ODDS_GAP})"
    stack_args = "winner, winner_rating, gain, loser, loser_rating, -gain"
    delta_expr = f"{WEEKLY_GAIN} * sum(surprise) / (sum(count) + {DAMPING_GAMES})"
    return (
        meetings.selectExpr("*", f"count / (1 + {odds_expr}) AS gain")
        .selectExpr(
            "week", "count", f"stack(2, {stack_args}) AS (player, rating, surprise)"
        )
        .groupBy("player", "week")
        .agg(*exprs("sum(count) AS games", f"max(rating) + {delta_expr} AS rating"))
    )


def _update_ratings_in_single_task(meetings: DataFrame) -> DataFrame:
    """Apply the weekly Elo update sequentially to a batch known to fit in a single task."""

    def apply_weekly_updates(table: pa.Table) -> pa.Table:
        player_ids = pa.chunked_array(
            table["winner"].chunks + table["loser"].chunks
        ).combine_chunks()
        encoded_players = player_ids.dictionary_encode()
        pairs = encoded_players.indices.to_numpy().reshape(2, -1)
        ratings = np.zeros(len(encoded_players.dictionary))
        ratings[pairs] = [
            table["winner_rating"].to_numpy(),
            table["loser_rating"].to_numpy(),
        ]
        weeks = table["week"].cast(pa.int32()).to_numpy()
        counts = table["count"].to_numpy()
        weekly_tables = []
        for week in np.unique(weeks):
            (winner, loser), count = pairs[:, weeks == week], counts[weeks == week]
            gain = count / (
                1 + 10 ** ((ratings[winner] - ratings[loser]) / TENFOLD_ODDS_GAP)
            )
            active_players, inverse_indices = np.unique(
                np.append(winner, loser), return_inverse=True
            )
            game_counts = np.bincount(inverse_indices, np.tile(count, 2)).astype(
                np.int64
            )
            residuals = np.bincount(inverse_indices, np.append(gain, -gain))
            ratings[active_players] += (
                WEEKLY_GAIN * residuals / (game_counts + DAMPING_GAMES)
            )
            week_start = pa.array(np.full(len(active_players), week), pa.date32())
            columns = [
                encoded_players.dictionary.take(active_players),
                week_start,
                game_counts,
                ratings[active_players],
            ]
            weekly_tables.append(
                pa.table(columns, ["player", "week", "games", "rating"])
            )
        return pa.concat_tables(weekly_tables)

    return meetings.groupBy().applyInArrow(apply_weekly_updates, _WEEKLY_RATINGS)
