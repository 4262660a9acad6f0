"""Deck leaderboards. Ranks are unique: ties are broken by deck string, descending."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, explode, expr, lit

from deckwise.functions.expressions import exprs
from deckwise.operators.sides import explode_sides
from deckwise.operators.stats import compute_stats
from deckwise.scale.ordered import with_row_number
from deckwise.scale.scratch import materialize
from deckwise.scale.top import top_k_per_group

DEFAULT_CRITERION = "ratio"
DEFAULT_LEADERBOARD_SIZE = 100
MIN_GAMES = 10

# Score expression for each ranking criterion; the highest score ranks first. "strength" is negated
# so that the lowest gap ranks first, which favours decks that win against stronger opponents.
CRITERIA = {
    "ratio": "victories / games",
    "victories": "victories",
    "games": "games",
    "players": "players",
    "clanMax": "clan_max",
    "strength": "0 - strength",
}
_SCORE_DISPLAY_COLUMNS = {"strength": "strength"}


def get_score_expr(criterion: str) -> str:
    """Return the SQL score for a case-sensitive criterion name; raise ValueError if unknown."""
    if criterion not in CRITERIA:
        raise ValueError(
            f"unknown criterion {criterion!r}; choose one of {', '.join(CRITERIA)}"
        )
    return CRITERIA[criterion]


def leaderboard_sort_order(score_expr: str, tiebreak_col: str = "deck") -> list[Column]:
    """Return sort columns that order by ``score_expr``, then ``tiebreak_col``, both descending."""
    return [expr(score_expr).desc(), desc(tiebreak_col)]


def filter_eligible(stats: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Keep the rows with at least ``min_games`` games."""
    return stats.filter(f"games >= {min_games:d}")


def top_decks(
    stats: DataFrame,
    criterion: str = DEFAULT_CRITERION,
    k: int = DEFAULT_LEADERBOARD_SIZE,
    min_games: int = MIN_GAMES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` eligible decks with their ``rank``, overall or grouped by ``per``."""
    return _build_leaderboard(
        filter_eligible(stats, min_games), get_score_expr(criterion), k, per
    )


def top_decks_all_criteria(
    stats: DataFrame,
    k: int = DEFAULT_LEADERBOARD_SIZE,
    min_games: int = MIN_GAMES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build the leaderboards for all six criteria in a single pass over the statistics."""
    scored = _unpivot_criterion_scores(filter_eligible(stats, min_games))
    return _build_leaderboard(scored, "score", k, ["criterion", *per]).drop("score")


def build_leaderboard_index(stats: DataFrame, leaderboards: DataFrame) -> DataFrame:
    """Summarize the stats and leaderboards of all grains per criterion and non-empty period.

    Each row has the period's ``matches`` and ``decks``, the number of ``ranked`` decks, the
    ``leader`` and the leader's value, ``best``. The last two are null for an empty leaderboard.
    """
    period_keys = ["grain", "period_start"]
    totals = (
        stats.groupBy(*period_keys)
        .agg(*exprs("sum(victories) AS matches", "count(*) AS decks"))
        .withColumn("criterion", explode(lit(list(CRITERIA))))
    )
    map_entries = ", ".join(
        f"'{name}', {value}"
        for name, value in (CRITERIA | _SCORE_DISPLAY_COLUMNS).items()
    )
    ranked_values = leaderboards.selectExpr(
        "*", f"map({map_entries})[criterion] AS value"
    )
    return (
        totals.unionByName(ranked_values, allowMissingColumns=True)
        .groupBy("criterion", *period_keys)
        .agg(
            *exprs(
                "max(matches) AS matches",
                "max(decks) AS decks",
                "int(count(rank)) AS ranked",
                "min_by(deck, rank) AS leader",
                "min_by(value, rank) AS best",
            )
        )
    )


def rank_every_deck(stats: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Rank every eligible deck under each criterion, with no limit on the number of decks."""
    scored = _unpivot_criterion_scores(materialize(filter_eligible(stats, min_games)))
    ranked = with_row_number(
        scored.select("criterion", "score", "deck"),
        ["criterion"],
        leaderboard_sort_order("score"),
        "place",
    )
    rank_exprs = [
        f"max(IF(criterion = '{criterion}', place, NULL)) AS {criterion.removesuffix('Max')}_rank"
        for criterion in CRITERIA
    ]
    return ranked.groupBy("deck").agg(*exprs(*rank_exprs))


def top_decks_by_confidence(
    stats: DataFrame,
    k: int = DEFAULT_LEADERBOARD_SIZE,
    min_games: int = MIN_GAMES,
    z: float = 1.96,
) -> DataFrame:
    """Rank decks by the Wilson ``lower_bound`` of the win ratio, which penalizes small samples."""
    scored = (
        filter_eligible(stats, min_games)
        .selectExpr(
            "*", "victories / games AS p", "double(games) AS n", f"double({z}) AS z"
        )
        .selectExpr(
            "deck",
            "victories",
            "games",
            """IF(victories = 0, 0,
                  (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
                  / (1 + z * z / n)) AS lower_bound""",
        )
    )
    return _build_leaderboard(scored, "lower_bound", k, ())


def top_decks_by_clan_tier(
    games: DataFrame,
    k: int = DEFAULT_LEADERBOARD_SIZE,
    min_games: int = MIN_GAMES,
    tier_width: int = 1000,
) -> DataFrame:
    """Build a win-ratio leaderboard for each ``tier`` of ``tier_width`` clan trophies."""
    tiered_sides = explode_sides(games).selectExpr(
        "*", f"CAST(floor(clan / {tier_width:d}) AS INT) AS tier"
    )
    stats = compute_stats(tiered_sides, ["tier", "deck"]).drop("clan_max", "strength")
    return top_decks(stats, "ratio", k, min_games, per=["tier"])


def _unpivot_criterion_scores(stats: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', double({score})" for name, score in CRITERIA.items()
    )
    return stats.selectExpr(
        "*", f"stack({len(CRITERIA)}, {stack_args}) AS (criterion, score)"
    )


def _build_leaderboard(
    df: DataFrame, score_expr: str, k: int, per: Sequence[str]
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in per]
    return top_k_per_group(df, leaderboard_sort_order(score_expr), k, per).selectExpr(
        *per, "rank", *value_cols
    )
