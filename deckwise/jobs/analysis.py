"""Batch job that aggregates games into deck statistics and writes them as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from deckwise.operators.sides import explode_sides
from deckwise.operators.stats import (
    FINAL_STATS_AGGS,
    finalize_stats,
    compute_partial_stats,
)
from deckwise.scale.scratch import materialize, scratch_scope
from deckwise.sources.deck_records import to_records
from deckwise.sources.filesystem import require_paths_absent
from deckwise.sources.games import read_games

LAYOUTS = ("records", "split")


def build_deck_records(games_df: DataFrame) -> DataFrame:
    """Compute each deck's statistics and player set in a single scan, ordered by deck."""
    return to_records(
        compute_partial_stats(explode_sides(games_df), ["deck"]), FINAL_STATS_AGGS
    )


def analyze(
    spark: SparkSession, source: str, output: str, layout: str = "records"
) -> None:
    """Read typed games and write each deck's statistics and players, ordered by deck.

    ``output`` must not exist. The ``records`` layout has one row per deck, including its players.
    The ``split`` layout scales to any number of players per deck: ``stats`` has one row per deck,
    ``players`` has one row per deck and player, and no task has to collect all players of a deck.
    """
    if layout not in LAYOUTS:
        raise ValueError(
            f"unknown layout {layout!r}; choose one of {', '.join(LAYOUTS)}"
        )
    require_paths_absent(spark, output)
    with scratch_scope(spark):
        games_df = read_games(spark, source)
        if layout == "records":
            build_deck_records(games_df).write.parquet(output)
            return
        partial_stats_df = materialize(
            compute_partial_stats(explode_sides(games_df), ["deck"])
        )
        deck_players_df = partial_stats_df.select("deck", "player")
        deck_players_df.orderBy("deck", "player").write.parquet(f"{output}/players")
        finalize_stats(partial_stats_df, ["deck"]).orderBy("deck").write.parquet(
            f"{output}/stats"
        )
