"""Streaming jobs that process raw report lines."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros, unix_seconds

from deckwise import schemas
from deckwise.functions.dates import from_utc_ntz
from deckwise.functions.expressions import exprs
from deckwise.jobs.incremental import merge_games
from deckwise.operators.validation import (
    STATUSES,
    select_accepted_games,
    classify_lines,
    select_rejected_lines,
)
from deckwise.sources.commits import CommitTable
from deckwise.sources.game_table import GameTable
from deckwise.streaming.base import StreamingAggregation, StreamJob
from deckwise.streaming.spans import (
    compute_covering_spans,
    to_micros,
    overlaps_any_span,
    floor_time_sql,
)

_REPORTS_SCHEMA = (
    "seq BIGINT, date STRING, player STRING, opponent STRING, crown1 INT, crown2 INT, "
    "arrival BIGINT"
)
_PAIRS_SCHEMA = "first_seq BIGINT, second_seq BIGINT, date STRING, agrees BOOLEAN"


class MatchCleaner(StreamJob):
    """Validates and deduplicates reports that arrive in ``seq`` order.

    The games table doubles as the deduplication state, recording which players already have a game
    at a given time. Each batch reads only the affected days. Rejected lines are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.games = GameTable(spark, f"{folder}/games")
        self.quarantine = CommitTable(
            spark, f"{folder}/quarantine", schemas.REJECTED_LINES
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return classify_lines(stream_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.quarantine.add(select_rejected_lines(batch_df, "file_name"), label)
        merge_games(select_accepted_games(batch_df), self.games, label=label)

    def result(self) -> DataFrame:
        return self.games.read().select(*schemas.GAME_COLUMNS)


class RejectMonitor(StreamingAggregation):
    """Counts lines by status and arrival hour, with each status's share of the hourly total."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "hour TIMESTAMP, status STRING, lines BIGINT, share DOUBLE"
        super().__init__(spark, folder, schema, ["hour", "status"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Keep one state row per hour, so any new line updates the shares of all its statuses.
        return (
            classify_lines(stream_df)
            .withColumn("arrival", unix_seconds(from_utc_ntz("received_at")))
            .groupBy(
                expr(f"timestamp_seconds({floor_time_sql('arrival', 3600)}) AS hour")
            )
            .agg(
                expr("count(*) AS all_lines"),
                *exprs(
                    *(
                        f"count_if(status = '{status}') AS `{status}`"
                        for status in STATUSES
                    )
                ),
            )
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        counts_df = batch_df.unpivot(
            ["hour", "all_lines"], None, "status", "lines"
        ).filter("lines > 0")
        return counts_df.selectExpr(
            "hour", "status", "lines", "lines / all_lines AS share"
        )


class ReportPairing(StreamJob):
    """Pairs both players' reports of a match if they arrive within a given interval.

    Each batch is joined with itself and with stored reports from the surrounding time range. Unlike
    a stateful stream-stream join, this never drops late files and lets Spark split the skewed
    partitions caused by repeatedly resent reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_arrival_gap: datetime.timedelta = datetime.timedelta(minutes=60),
    ):
        super().__init__(spark, folder)
        self.within = to_micros(max_arrival_gap)
        self.reports = CommitTable(
            spark, f"{folder}/reports", _REPORTS_SCHEMA, sort_by=["arrival"]
        )
        self.pairs = CommitTable(spark, f"{folder}/pairs", _PAIRS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            select_accepted_games(
                classify_lines(stream_df.filter("received_at IS NOT NULL")),
                "received_at",
            )
            .filter("player1.id <> player2.id")
            .select(
                "seq",
                "date",
                col("player1.id").alias("player"),
                col("player2.id").alias("opponent"),
                "crown1",
                "crown2",
                unix_micros(from_utc_ntz("received_at")).alias("arrival"),
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        spans = compute_covering_spans(
            batch_df, "arrival", "arrival", margin=self.within
        )
        stored_df = self.reports.read().filter(
            overlaps_any_span("arrival", "arrival", spans)
        )
        # Commit pairs first, so the stored reports never include the batch being paired.
        self.pairs.add(self._pair(batch_df, stored_df), label)
        self.reports.add(batch_df, label)

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _pair(self, batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Pair the batch's reports with each other and with previously stored reports.

        The join key includes a time bucket, so resent duplicates that arrive far apart are never
        compared. Buckets are wide enough that a report's matches span at most two of them.
        """
        bucket_width = 2 * self.within + 1
        buckets_sql = ", ".join(
            floor_time_sql(f"arrival {sign} {self.within}", bucket_width)
            for sign in "-+"
        )
        new_df = batch_df.selectExpr(
            "*", f"explode(array_distinct(array({buckets_sql}))) AS slot"
        )
        candidates_df = (
            batch_df.selectExpr("*", "true AS in_batch")
            .unionByName(stored_df.selectExpr("*", "false AS in_batch"))
            .selectExpr("*", f"{floor_time_sql('arrival', bucket_width)} AS slot")
        )
        join_condition = expr(f"""new.date = known.date AND new.slot = known.slot
                AND new.player = known.opponent AND new.opponent = known.player
                AND abs(new.arrival - known.arrival) <= {self.within}
                AND (NOT known.in_batch OR known.seq < new.seq)""")
        return (
            new_df.alias("new")
            .join(candidates_df.alias("known"), join_condition)
            .selectExpr(
                "least(new.seq, known.seq) AS first_seq",
                "greatest(new.seq, known.seq) AS second_seq",
                "new.date",
                "new.crown1 = known.crown2 AND new.crown2 = known.crown1 AS agrees",
            )
        )
