"""Streaming aggregations of deck and card statistics. Games may arrive out of order.

Running totals are kept in Spark's state store, and each micro-batch writes only the changed rows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, window

from deckwise import schemas
from deckwise.functions.cards import decode_card_set, format_card, with_card_set
from deckwise.functions.dates import collect_distinct_days, is_in_days
from deckwise.functions.expressions import exprs
from deckwise.operators.ranking import (
    DEFAULT_LEADERBOARD_SIZE,
    MIN_GAMES,
    filter_eligible,
    top_decks,
)
from deckwise.operators.sides import (
    with_game_period,
    explode_sides,
    explode_sides_by_period,
)
from deckwise.operators.stats import PARTIAL_STATS_AGGS, compute_win_counts
from deckwise.sources.commits import UpsertTable
from deckwise.streaming.base import StreamingAggregation


class StreamingDeckStats(StreamingAggregation):
    """Maintains the five all-time statistics for each deck, with exact distinct player counts.

    The state store holds one small entry per deck and one per (deck, player), never a player set.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, schemas.DECK_STATS, ["deck"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sides_df = explode_sides(stream_df)
        distinct_deck_players_df = _deduplicate_within_partitions(
            sides_df.select("deck", "player")
        ).dropDuplicates()
        return (
            sides_df.select("deck", "won", "clan", "gap")
            .unionByName(distinct_deck_players_df, allowMissingColumns=True)
            .groupBy("deck")
            .agg(*exprs(*PARTIAL_STATS_AGGS, "count(player) AS players"))
            .withColumn("strength", expr("winning_gap / games"))
            .select("deck", *schemas.STATISTICS)
        )


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch, since streaming ``dropDuplicates`` has no map-side combine."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


class StreamingWeeklyLeaderboards(StreamingAggregation):
    """Maintains weekly top decks by win ratio. Late games update the week they were played in.

    Counts only increase, so eligible decks stay eligible and a leaderboard never shrinks. Upserting
    a week's new ranks therefore overwrites all of its previous ranks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = DEFAULT_LEADERBOARD_SIZE,
        min_games: int = MIN_GAMES,
    ):
        counts_schema = "week DATE, deck STRING, victories BIGINT, games BIGINT"
        super().__init__(spark, folder, counts_schema, ["week", "deck"])
        self.k, self.min_games = k, min_games
        self.boards = UpsertTable(
            spark, f"{folder}/boards", f"{counts_schema}, rank INT", ["week", "rank"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        counts_df = compute_win_counts(
            explode_sides_by_period(stream_df, "week"), ["week", "deck"]
        )
        return filter_eligible(counts_df, self.min_games)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        super().apply(batch_df, label)
        affected_weeks_df = self.totals.read().filter(
            is_in_days("week", collect_distinct_days(batch_df, "week"))
        )
        self.boards.upsert(
            top_decks(affected_weeks_df, "ratio", self.k, self.min_games, ["week"]),
            label,
        )

    def result(self) -> DataFrame:
        return self.boards.read().select("week", "rank", "deck", "victories", "games")


class StreamingCardUsage(StreamingAggregation):
    """Counts games and wins per card over sliding windows aligned to midnight UTC."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        schema = "window_start TIMESTAMP, card STRING, games BIGINT, victories BIGINT"
        super().__init__(spark, folder, schema, ["window_start", "card"])
        self.length, self.slide = length, slide

    def transform(self, stream_df: DataFrame) -> DataFrame:
        card_usage_df = (
            with_card_set(explode_sides(with_game_period(stream_df)))
            .withColumn("window", window("instant", self.length, self.slide))
            .withColumn("window_start", col("window.start"))
            .withColumn("card", explode(decode_card_set("card_set")))
        )
        return compute_win_counts(card_usage_df, ["window_start", "card"]).withColumn(
            "card", format_card("card")
        )
