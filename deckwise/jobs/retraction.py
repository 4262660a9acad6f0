"""Retraction of invalid games from the game table and the deck statistics derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deckwise import schemas
from deckwise.operators.quality import with_problems
from deckwise.operators.sides import explode_sides
from deckwise.operators.stats import FINAL_STATS_AGGS, compute_partial_stats
from deckwise.scale.scratch import materialize, scratch_scope
from deckwise.scale.skew import with_join_hint
from deckwise.sources.commits import CommitTable
from deckwise.sources.deck_records import to_records
from deckwise.sources.game_table import GameTable


def corrected_deck_table(spark: SparkSession, path: str) -> CommitTable:
    """Return a deck table with a ``retracted`` count of sides removed by the last retraction."""
    return CommitTable(spark, path, f"{schemas.DECK_RECORDS}, retracted BIGINT")


def retract_invalid_games(
    game_table: GameTable, deck_table: CommitTable, catalog_df: DataFrame
) -> None:
    """Delete games that fail data quality checks and correct the affected deck records.

    Player sets and the clan maximum can't be updated by subtraction, so affected decks are
    recomputed from their remaining games. A ``ValueError`` is therefore raised if their records
    count games missing from the game table. The deck table is committed before the game table, so
    an interrupted run is safe to retry.
    """
    checked_df = with_problems(game_table.read_with_loads(), catalog_df)
    valid_games_df = checked_df.filter("size(problems) = 0").drop("problems")
    with scratch_scope(game_table.spark):
        invalid_sides_df = explode_sides(checked_df.filter("size(problems) > 0"))
        affected_decks_df = materialize(
            invalid_sides_df.groupBy("deck").agg(expr("count(*) AS retracted"))
        )
        if affected_decks_df.isEmpty():
            return
        commit_label = f"retraction-{game_table.commits()[-1].number}"
        if not deck_table.has(commit_label):
            deck_table.replace(
                _corrected(
                    deck_table.read().drop("retracted"),
                    affected_decks_df,
                    valid_games_df,
                ),
                commit_label,
            )
        game_table.replace(valid_games_df, commit_label)


def _corrected(
    records_df: DataFrame, affected_decks_df: DataFrame, valid_games_df: DataFrame
) -> DataFrame:
    remaining_sides_df = explode_sides(valid_games_df).join(
        with_join_hint(affected_decks_df), "deck", "semi"
    )
    recomputed_df = materialize(
        to_records(
            compute_partial_stats(remaining_sides_df, ["deck"]), FINAL_STATS_AGGS
        )
    )
    mismatched_row = (
        affected_decks_df.join(
            records_df.selectExpr("deck", "games AS counted"), "deck", "left"
        )
        .join(recomputed_df.select("deck", "games"), "deck", "left")
        .filter("counted IS DISTINCT FROM coalesce(games, 0) + retracted")
        .first()
    )
    if mismatched_row is not None:
        raise ValueError(
            f"the record of deck {mismatched_row.deck!r} isn't made of the stored games"
        )
    unchanged_df = records_df.join(
        with_join_hint(affected_decks_df), "deck", "anti"
    ).selectExpr("*", "0L AS retracted")
    return unchanged_df.unionByName(
        recomputed_df.join(with_join_hint(affected_decks_df), "deck")
    ).orderBy("deck")
