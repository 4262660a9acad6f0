"""Test published tables: atomic version swaps, cross-session reads and leaderboard pagination."""

from datetime import date

import pytest
from pyspark.sql import SparkSession

from deckwise.jobs.publishing import read_board, read_ranks
from deckwise.plans import leaderboards
from deckwise.scale.scratch import scratch_scope
from deckwise.sources.serving import publish_table, read_published_table
from tests.comparing import collect_sorted_rows

LEADERBOARDS_TABLE = "deckwise_period_boards"
WEEK_START = date(2024, 12, 30)


@pytest.fixture(scope="module")
def boards(spark, odd_dir) -> list[tuple]:
    with scratch_scope(spark):
        return collect_sorted_rows(
            leaderboards.publish_period_leaderboards(spark, odd_dir)
        )


@pytest.mark.parametrize("step", ["CREATE TABLE", "ALTER VIEW", "SHOW TABLES"])
def test_version_swap_is_atomic_when_interrupted_at_any_step(spark, monkeypatch, step):
    def publish_version(version: int):
        df = spark.range(2).selectExpr("id AS part", f"{version} AS version")
        return publish_table(df, "switched", partition_by=["part"])

    def fail_at_step(session, statement, *args):
        if statement.startswith(step):
            raise InterruptedError("stopped by the test")
        return original_sql(session, statement, *args)

    publish_version(1)
    original_sql = SparkSession.sql
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SparkSession, "sql", fail_at_step)
        publish_version(2)
    expected_version = 2 if step == "SHOW TABLES" else 1
    assert collect_sorted_rows(spark.table("switched")) == [
        (0, expected_version),
        (1, expected_version),
    ]
    assert collect_sorted_rows(publish_version(3)) == [(0, 3), (1, 3)]
    assert spark.sql("SHOW TABLES LIKE 'switched*'").count() <= 4


def test_publish_renames_conflicting_table_and_preserves_its_rows(spark):
    spark.range(3).write.saveAsTable("foreign_board")
    assert collect_sorted_rows(
        publish_table(spark.sql("SELECT 'new' AS deck"), "foreign_board")
    ) == [("new",)]
    (backup_table,) = spark.sql("SHOW TABLES LIKE 'foreign_board__replaced*'").collect()
    assert spark.table(backup_table.tableName).count() == 3


def test_published_report_is_readable_after_scratch_cleanup_and_view_drop(
    spark, odd_dir
):
    with scratch_scope(spark):
        published_rows = collect_sorted_rows(
            leaderboards.publish_leaderboard(spark, odd_dir)
        )
    spark.sql("DROP VIEW deckwise_leaderboard")
    assert (
        collect_sorted_rows(
            read_published_table(spark.newSession(), "deckwise_leaderboard")
        )
        == published_rows
    )


def test_pages_cover_full_leaderboard_and_read_only_its_partition(spark, boards):
    expected = [row for row in boards if row[:3] == ("games", "week", WEEK_START)]
    pages = [
        read_board(spark, LEADERBOARDS_TABLE, "games", "week", WEEK_START, *ranks)
        for ranks in [(1, 2), (3,)]
    ]
    paged_rows = [row for page in pages for row in page.collect()]
    assert [(*row[:3], *row[4:]) for row in paged_rows] == expected
    assert len(expected) > 2 and {row.board_size for row in paged_rows} == {
        len(expected)
    }

    filtered_df = read_ranks(
        spark, LEADERBOARDS_TABLE, criterion="games", grain="week", period=WEEK_START
    )
    assert collect_sorted_rows(filtered_df) == expected
    for page in (*pages, filtered_df):
        (file,) = page.inputFiles()
        assert "/criterion=games/grain=week/period_start=2024-12-30/" in file


@pytest.mark.usefixtures("boards")
def test_missing_leaderboard_is_empty_and_unknown_criterion_or_grain_raises(spark):
    assert (
        collect_sorted_rows(
            read_board(spark, LEADERBOARDS_TABLE, "games", "week", date(2023, 1, 2))
        )
        == []
    )
    assert (
        collect_sorted_rows(read_board(spark, LEADERBOARDS_TABLE, "games", "week"))
        == []
    )
    assert (
        collect_sorted_rows(
            read_board(spark, LEADERBOARDS_TABLE, "games", "all", first=101)
        )
        == []
    )
    with pytest.raises(ValueError, match="unknown criterion"):
        read_board(spark, LEADERBOARDS_TABLE, "clanmax", "all")
    with pytest.raises(ValueError, match="unknown grain"):
        read_board(spark, LEADERBOARDS_TABLE, "games", "Week", WEEK_START)
