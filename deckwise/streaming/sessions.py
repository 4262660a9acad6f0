"""Incremental sessionization of player games that may arrive out of order.

Spark's built-in session windows can't emit a session until the watermark closes it, so sessions are
maintained in a table instead. Each batch is shuffled once, by player, which fully computes the
sessions that contain only its games. Only the other sessions need a deck count from the history.

Time is bucketed into *slots* the length of the session gap. All of a player's games in one slot
belong to the same session, so hot keys are pre-aggregated by slot. This bounds the rows sorted per
player by the number of slots, no matter how many games a bot plays.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deckwise.functions.expressions import exprs
from deckwise.operators.sides import build_player_timelines
from deckwise.operators.stats import WIN_COUNT_MERGE_AGGS, WIN_COUNT_AGGS
from deckwise.scale.scratch import materialize
from deckwise.scale.skew import join_skewed, split_hot_keys
from deckwise.sources.commits import CommitTable, UpsertTable
from deckwise.streaming.base import StreamJob
from deckwise.streaming.spans import (
    compute_covering_spans,
    to_micros,
    overlaps_any_span,
    floor_time_sql,
)

_SESSIONS_SCHEMA = "player STRING, first BIGINT, last BIGINT, games BIGINT, victories BIGINT, decks BIGINT"
_DECK_USES_SCHEMA = "player STRING, slot BIGINT, deck STRING"


class StreamingSessions(StreamJob):
    """Group each player's games into sessions, split at gaps longer than ``session_gap``.

    A batch upserts only the sessions it affects, and deletes those it merges into others.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session_gap: datetime.timedelta = datetime.timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self.pause = to_micros(session_gap)
        self.sessions = UpsertTable(
            spark,
            f"{folder}/sessions",
            _SESSIONS_SCHEMA,
            ["player", "first"],
            sort_by=["first"],
        )
        self.deck_uses = CommitTable(
            spark, f"{folder}/deck_uses", _DECK_USES_SCHEMA, sort_by=["slot"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return build_player_timelines(stream_df).selectExpr(
            "player", "deck", "won", "unix_micros(instant) AS at"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self.sessions.has(label):
            return
        batch_df = batch_df.withColumn("slot", expr(floor_time_sql("at", self.pause)))
        self.deck_uses.add(batch_df.select("player", "slot", "deck"), label)
        changed_df = materialize(self._changed_sessions(batch_df))
        self.sessions.upsert(
            self._with_decks(changed_df.drop("replaced")),
            label,
            removed_keys=changed_df.selectExpr("player", "explode(replaced) AS first"),
        )

    def result(self) -> DataFrame:
        return self.sessions.read().selectExpr(
            "player",
            "timestamp_micros(first) AS started_at",
            "timestamp_micros(last) AS ended_at",
            "games",
            "victories",
            "decks",
        )

    def _fresh_play(self, batch_df: DataFrame) -> DataFrame:
        """Return one row per game with its deck, or per slot for players too large for one task."""
        regular_df, hot_df = split_hot_keys(batch_df, ["player"])
        count_exprs = (
            "bigint(won IS TRUE) AS victories",
            "bigint(won IS NOT NULL) AS games",
        )
        games_df = regular_df.selectExpr(
            "player",
            "deck",
            "at AS first",
            "at AS last",
            *count_exprs,
            "'game' AS kind",
        )
        if hot_df is None:
            return games_df
        slots_df = hot_df.groupBy("player", "slot").agg(
            *exprs(
                "min(at) AS first", "max(at) AS last", *WIN_COUNT_AGGS, "'slot' AS kind"
            )
        )
        return games_df.unionByName(slots_df.drop("slot"), allowMissingColumns=True)

    def _changed_sessions(self, batch_df: DataFrame) -> DataFrame:
        """Return the sessions with new games; ``replaced`` lists the start times they supersede.

        ``decks`` is null if the session includes a stored session or a pre-aggregated slot.
        """
        spans = compute_covering_spans(batch_df, "at", "at", margin=self.pause)
        overlapping_df = self.sessions.read(
            among=overlaps_any_span("first", "last", spans)
        )
        existing_df = overlapping_df.selectExpr("* EXCEPT (decks)", "'session' AS kind")
        window_spec = "PARTITION BY player ORDER BY first, last"
        prev_max_end = f"max(last) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            self._fresh_play(batch_df)
            .unionByName(existing_df, allowMissingColumns=True)
            .selectExpr(
                "*",
                f"IF(first - {prev_max_end} <= {self.pause}, NULL, first) AS opening",
            )
            .selectExpr("*", f"max(opening) OVER ({window_spec}) AS start")
            .groupBy("player", "start")
            .agg(
                *exprs(
                    *WIN_COUNT_MERGE_AGGS,
                    "max(last) AS last",
                    "IF(every(kind = 'game'), bigint(size(collect_set(deck))), NULL) AS decks",
                    "every(kind = 'session') AS untouched",
                    "collect_list(IF(kind = 'session' AND first > start, first, NULL)) AS replaced",
                )
            )
            .filter("NOT untouched")
            .selectExpr("* EXCEPT (start, untouched)", "start AS first")
        )

    def _with_decks(self, sessions_df: DataFrame) -> DataFrame:
        """Fill in null ``decks`` by counting the distinct decks in the slots each session covers."""
        missing_decks_df = sessions_df.filter("decks IS NULL").drop("decks")
        spans = compute_covering_spans(
            missing_decks_df, "first", "last", margin=self.pause
        )
        if not spans:
            return sessions_df
        deck_uses_df = self.deck_uses.read().filter(
            overlaps_any_span("slot", "slot", spans)
        )
        slots_expr = f"explode(sequence({floor_time_sql('first', self.pause)}, last, {self.pause})) AS slot"
        deck_counts_df = (
            join_skewed(
                deck_uses_df,
                missing_decks_df.selectExpr("*", slots_expr),
                ["player", "slot"],
            )
            .groupBy(*missing_decks_df.columns)
            .agg(expr("count(DISTINCT deck) AS decks"))
        )
        return sessions_df.filter("decks IS NOT NULL").unionByName(deck_counts_df)
