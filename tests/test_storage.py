"""Test reading and writing files and tables, including recovery from failed writes."""

import gzip
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from deckwise.jobs.analysis import analyze
from deckwise.jobs.publishing import read_ranks
from deckwise.operators.sides import flatten_games
from deckwise.operators.stats import get_distinct_deck_players, deck_stats
from deckwise.sources import deck_records
from deckwise.sources import games as game_files
from deckwise.sources.commits import CommitTable, UpsertTable, PartitionOverwriteTable
from deckwise.sources.deck_records import read_deck_stats
from deckwise.sources.serving import publish_table
from tests.builders import Game, make_df, make_games_df, make_edge_case_games
from tests.comparing import assert_rows_equal, collect_sorted_rows

PAIRS_SCHEMA = "value INT, key STRING"


def test_text_output_is_sorted_by_date_and_seq_across_part_files(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    games = [game._replace(crown2=game.seq) for game in make_edge_case_games(300)]
    game_files.write_games_text(
        make_games_df(spark, games[::-1]), str(tmp_path / "out")
    )
    files = sorted(tmp_path.glob("out/part-*"))
    lines = [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert len(files) > 1
    assert [int(line.split()[-1]) for line in lines] == [
        game.seq for game in sorted(games, key=lambda game: (game.date, game.seq))
    ]


def test_reading_one_month_prunes_other_partitions(spark, tmp_path):
    games = [
        Game(1, "2024-12-31T23:00:00-02:00"),
        Game(2, "2024-12-01T00:00:00Z"),
        Game(3, ""),
    ]
    path = str(tmp_path / "out")
    game_files.write_games_by_month(make_games_df(spark, games), path)
    assert_rows_equal(flatten_games(game_files.read_games(spark, path)), games)
    for file in tmp_path.glob("out/month=2024-12-01/*.parquet"):
        file.write_text("made unreadable for the test")
    january_df = game_files.read_games_by_month(spark, path, date(2025, 1, 1))
    assert_rows_equal(flatten_games(january_df.drop("month")), games[:1])


def test_oversized_player_set_raises_unless_layout_is_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deck_records, "MAX_SET_BYTES", 1000)
    games_df = make_games_df(
        spark, [Game(seq, player1=f"p{seq}") for seq in range(100)]
    )
    source_path = str(tmp_path / "games")
    game_files.write_games(games_df, source_path)
    with pytest.raises(PySparkException, match="deck X do not fit one row"):
        analyze(spark, source_path, f"{tmp_path}/records")
    analyze(spark, source_path, f"{tmp_path}/split", layout="split")
    assert_rows_equal(
        read_deck_stats(spark, f"{tmp_path}/split/stats"),
        collect_sorted_rows(deck_stats(games_df)),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/split/players"),
        collect_sorted_rows(get_distinct_deck_players(games_df)),
    )


@pytest.mark.parametrize(
    "write",
    [
        game_files.write_games,
        game_files.write_games_by_month,
        game_files.write_games_text,
    ],
)
def test_write_raises_if_output_exists(spark, tmp_path, write):
    with pytest.raises(FileExistsError):
        write(make_games_df(spark, [Game(1)]), str(tmp_path))


def test_commits_are_idempotent_per_label_and_incomplete_writes_are_ignored(
    spark, tmp_path
):
    table = CommitTable(spark, str(tmp_path), PAIRS_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.add(make_df(spark, [(1, "a")], PAIRS_SCHEMA), "first")
    table.add(make_df(spark, [(2, "a")], PAIRS_SCHEMA), "first")
    table.add(make_df(spark, [(3, "b")], PAIRS_SCHEMA), "second")
    next(tmp_path.glob("*-second/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.add(make_df(spark, [(4, "b")], PAIRS_SCHEMA), "second")
    table.compact()
    table.add(make_df(spark, [(5, "b")], PAIRS_SCHEMA), "second")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (4, "b")]
    with pytest.raises(ValueError, match="label"):
        table.add(table.read(), "../elsewhere")


def test_glob_characters_in_table_paths_are_treated_literally(spark, tmp_path):
    table = PartitionOverwriteTable(spark, f"{tmp_path}/t[1]", PAIRS_SCHEMA, "key")
    for value in (1, 2):
        table.add(make_df(spark, [(value, "a")], PAIRS_SCHEMA), "once")
    assert len(table.commits()) == 1 and collect_sorted_rows(table.read()) == [(1, "a")]
    for partition_by in ([], ["key"]):
        published_df = publish_table(
            table.read(), "patterned", f"{tmp_path}/{{p,*}}", partition_by
        )
        assert collect_sorted_rows(published_df) == [(1, "a")]


def test_compaction_bounds_live_commits_and_write_amplification(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), "id BIGINT", compact_after=16)
    for batch_id in range(100):
        table.add(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
        assert len(table.live_commits()) <= 16
    assert collect_sorted_rows(table.read()) == [(batch_id,) for batch_id in range(100)]
    assert table.has("batch-3") and table.read_commits(table.commits()).count() < 350


def test_commit_overwrites_only_its_own_partitions(spark, tmp_path):
    table = PartitionOverwriteTable(spark, str(tmp_path), PAIRS_SCHEMA, "key")
    table.add(make_df(spark, [(1, "a"), (2, "a"), (3, "b")], PAIRS_SCHEMA))
    table.add(make_df(spark, [(4, "a"), (5, "c")], PAIRS_SCHEMA))
    table.add(make_df(spark, [], PAIRS_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(3, "b"), (4, "a"), (5, "c")]


def test_auto_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"], compact_after=2)
    table.upsert(make_df(spark, [(1, "a"), (2, "b"), (3, None)], PAIRS_SCHEMA), "one")
    table.upsert(
        make_df(spark, [(4, None)], PAIRS_SCHEMA),
        "two",
        make_df(spark, [("b",)], "key STRING"),
    )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (4, None)]
    table.upsert(make_df(spark, [(5, "a")], PAIRS_SCHEMA), "three")
    assert collect_sorted_rows(table.read()) == [(4, None), (5, "a")]
    assert len(table.live_commits()) == 2


def test_publish_removes_stale_ranks_and_keeps_previous_version_on_failure(spark):
    def make_ranks_df(count: int):
        return spark.range(1, count + 1).toDF("rank")

    publish_table(make_ranks_df(5), "board")
    assert collect_sorted_rows(read_ranks(spark, "board", 4, 9)) == [(4,), (5,)]
    assert collect_sorted_rows(publish_table(make_ranks_df(2), "board")) == [(1,), (2,)]
    with pytest.raises(PySparkException):
        publish_table(make_ranks_df(2).filter("assert_true(rank = 1) IS NULL"), "board")
    assert collect_sorted_rows(spark.table("board")) == [(1,), (2,)]
    assert collect_sorted_rows(publish_table(make_ranks_df(0), "board")) == []
