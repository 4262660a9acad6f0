"""Verify that each streaming job produces exact results after a mid-batch failure and restart."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from deckwise.scale.skew import MAX_GROUP_ROWS_KEY
from deckwise.sources.commits import CommitTable
from deckwise.streaming import results_sql
from deckwise.streaming.base import arriving_games, arriving_reports
from deckwise.streaming.games import (
    StreamingCardUsage,
    StreamingDeckStats,
    StreamingWeeklyLeaderboards,
)
from deckwise.streaming.reports import RejectMonitor, ReportPairing
from deckwise.streaming.sessions import StreamingSessions
from tests.builders import Game, make_games_df
from tests.comparing import assert_matches_sql, assert_rows_equal, count_shuffled_rows


def write_input_file(table, input_dir, file_index: int) -> None:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table, input_dir / f"{file_index}.parquet")
    os.utime(input_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1))


def write_three_input_files(table, input_dir) -> None:
    rows_per_file = len(table) // 3 + 1
    for file_index in range(3):
        write_input_file(
            table.slice(file_index * rows_per_file, rows_per_file),
            input_dir,
            file_index,
        )


def run_with_failure_and_restart(job, stream_df, monkeypatch):
    """Inject a failure right after the second micro-batch's first commit, then restart the job."""
    original_add = CommitTable.add

    def add_then_fail(table, df, label=None):
        commit = original_add(table, df, label)
        if label == "batch-1":
            raise InterruptedError("stopped by the test")
        return commit

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(CommitTable, "add", add_then_fail)
        job.catch_up(stream_df)
    return job.catch_up(stream_df)


@pytest.fixture
def reports(spark, odd_dir, tmp_path):
    write_three_input_files(
        pq.read_table(f"{odd_dir}/match_log.parquet").sort_by("seq"), tmp_path / "in"
    )
    return arriving_reports(spark, str(tmp_path / "in"), files_per_batch=1)


@pytest.fixture
def games(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/stored_games.parquet")
    shuffled_table = table.take(random.Random(0).sample(range(len(table)), len(table)))
    write_three_input_files(shuffled_table, tmp_path / "in")
    return arriving_games(spark, str(tmp_path / "in"), files_per_batch=1)


@pytest.mark.parametrize(
    ("job_type", "source", "statement"),
    [
        pytest.param(
            RejectMonitor, "reports", results_sql.HOURLY_STATUS_SQL, id="rejects"
        ),
        pytest.param(
            ReportPairing, "reports", results_sql.REPORT_PAIRS_SQL, id="pairs"
        ),
        pytest.param(
            StreamingDeckStats, "games", results_sql.DECK_STATS_SQL, id="deck-stats"
        ),
        pytest.param(
            StreamingWeeklyLeaderboards,
            "games",
            results_sql.WEEKLY_BOARDS_SQL,
            id="boards",
        ),
        pytest.param(
            StreamingCardUsage, "games", results_sql.CARD_WINDOWS_SQL, id="cards"
        ),
        pytest.param(
            StreamingSessions, "games", results_sql.SESSIONS_SQL, id="sessions"
        ),
    ],
)
def test_streaming_result_matches_batch_sql_after_restart(
    spark, odd_dir, tmp_path, monkeypatch, request, job_type, source, statement
):
    job = job_type(spark, str(tmp_path / "job"))
    result_df = run_with_failure_and_restart(
        job, request.getfixturevalue(source), monkeypatch
    )
    assert_matches_sql(result_df, odd_dir, statement)


def test_late_arriving_game_merges_two_sessions(spark, tmp_path):
    job = StreamingSessions(spark, str(tmp_path / "job"))

    def ingest_and_get_sessions(file_index: int, *games: Game):
        write_input_file(
            make_games_df(spark, games).toArrow(), tmp_path / "in", file_index
        )
        sessions_df = job.catch_up(arriving_games(spark, str(tmp_path / "in")))
        return sessions_df.filter("player = 'a'").select("games", "decks")

    initial_games = [Game(1, "2025-01-01T10:00:00Z"), Game(2, "2025-01-01T11:00:00Z")]
    assert_rows_equal(ingest_and_get_sessions(0, *initial_games), [(1, 1), (1, 1)])
    assert_rows_equal(ingest_and_get_sessions(1, Game(3, "unknown")), [(1, 1), (1, 1)])
    assert_rows_equal(
        ingest_and_get_sessions(2, Game(4, "2025-01-01T10:30:00Z", cards1="Z")),
        [(3, 2)],
    )


def test_sessions_match_batch_sql_with_skewed_player_keys(
    spark, odd_dir, tmp_path, configure, games
):
    configure(MAX_GROUP_ROWS_KEY, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    sessions_df = StreamingSessions(spark, str(tmp_path / "job")).catch_up(games)
    assert_matches_sql(sessions_df, odd_dir, results_sql.SESSIONS_SQL)


def test_new_sessions_are_shuffled_once_without_shuffling_history(spark, tmp_path):
    job = StreamingSessions(spark, str(tmp_path / "job"))

    def apply_batch_and_count_shuffled_rows(day: str, *late_games: Game) -> int:
        games = [
            Game(seq, f"{day}T10:00:00Z", f"a{seq}", player2=f"b{seq}")
            for seq in range(500)
        ]
        batch_df = job.condense(
            job.transform(make_games_df(spark, [*games, *late_games]))
        )
        batch_df.write.parquet(path := str(tmp_path / day))
        return count_shuffled_rows(
            spark, lambda: job.apply(spark.read.parquet(path), day)
        )

    assert 0 < apply_batch_and_count_shuffled_rows("2025-02-01", Game(-1)) < 1100
    assert (
        0
        < apply_batch_and_count_shuffled_rows("2025-03-01", Game(-2, cards1="Z"))
        < 1100
    )
    session_counts_df = job.result().groupBy("games", "decks").count()
    assert_rows_equal(session_counts_df, [(1, 1, 2000), (2, 1, 1), (2, 2, 1)])


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    job = StreamingDeckStats(spark, str(tmp_path / "job"))
    for epoch_seconds in (10**9, 0):
        write_input_file(
            make_games_df(spark, [Game(1)]).toArrow(), tmp_path / "in", epoch_seconds
        )
        stats_df = job.catch_up(arriving_games(spark, str(tmp_path / "in")))
    assert_rows_equal(
        stats_df.select("deck", "games", "players"), [("X", 2, 1), ("Y", 2, 1)]
    )
