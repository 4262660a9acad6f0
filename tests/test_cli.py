"""End-to-end tests for typical CLI workflows. The logs are synthetic."""

import datetime
import os

import pytest

from deckwise.cli import main
from deckwise.sources.games import read_games
from tests.builders import Game
from tests.comparing import assert_rows_equal


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured stdout."""
    for filename, days in {
        "january.jsonl": range(1, 13),
        "late.jsonl": range(12, 15),
    }.items():
        games = [
            Game(day, f"2025-01-{day:02d}T10:00:00Z", cards2=f"deck {day}")
            for day in days
        ]
        lines = [game.report() for game in games] + [
            "cut off",
            Game(0).report(["clanTr"]),
        ]
        (tmp_path / filename).write_text("\n".join(lines))

    def run(command_line: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command_line.split()], spark)
        return capsys.readouterr().out

    return run


def test_builds_and_serves_leaderboard_from_raw_log(spark, tmp_path, command):
    assert (
        command("clean ~/january.jsonl ~/clean --default-clan 0")
        == "{'date-error': 1}\n"
    )
    command("store-by-month ~/clean/games ~/months")
    command("analyze ~/months ~/decks")
    command("export-board ~/decks ~/board --k 12 --min-games 1")
    (leaderboard_file,) = tmp_path.glob("board/part-*")
    assert [
        int(line.split("\t")[0]) for line in leaderboard_file.read_text().splitlines()
    ] == [*range(1, 13)]

    command("rank ~/decks top_three --criterion clanMax --k 3 --min-games 1")
    spark.sql("DROP VIEW top_three")
    page = command("lookup top_three --first 2 --last 2")
    assert "deck 9" in page and "deck 8" not in page


def test_builds_and_serves_site_without_metastore(spark, command):
    index = command("site ~/january.jsonl ~/text cli_stats cli_boards --min-games 1")
    assert "games\tweek\t2025-01-06\t7\t8\t8\tX\t7.0" in index.splitlines()
    spark.sql("DROP VIEW cli_boards")
    assert len(command("lookup cli_boards").splitlines()) == 1 + 6 * (6 + 8 + 13 + 13)
    _, line = command(
        "page cli_boards games week --period 2025-01-06 --last 1"
    ).splitlines()
    assert line.startswith("games\tweek\t2025-01-06\t8\t1\tX\t")


def test_incremental_merge_refresh_and_upsert(spark, tmp_path, command):
    command("clean ~/january.jsonl ~/clean")
    command("load-games ~/clean/games ~/games")
    assert command("refresh ~/games ~/weekly") == "['2024-12-30', '2025-01-06']\n"
    command("merge ~/late.jsonl ~/games")
    assert command("refresh ~/games ~/weekly") == "['2025-01-13']\n"
    assert read_games(spark, f"{tmp_path}/games").count() == 14

    command("analyze ~/clean/games ~/records")
    command("load-decks ~/records ~/decks")
    command("upsert ~/games ~/decks next-season")
    command("rank ~/decks all_seasons")
    assert_rows_equal(spark.table("all_seasons").select("deck", "games"), [("X", 26)])


def test_report_does_not_overwrite_existing_output(
    spark, tmp_path, data_dir, command, capsys
):
    command_line = f"report top_decks_by_confidence {data_dir} --output ~/report"
    command(command_line)
    assert spark.read.parquet(f"{tmp_path}/report").count() == 100
    with pytest.raises(SystemExit):
        command(command_line)
    assert "output path exists" in capsys.readouterr().err


def test_delay_report_reads_archived_log(spark, tmp_path, command):
    mtime = datetime.datetime(2025, 1, 15, 9, 59, tzinfo=datetime.UTC).timestamp()
    os.utime(tmp_path / "late.jsonl", (mtime, mtime))
    command("archive-log ~/late.jsonl ~/data/match_log.parquet")
    command("report report_delays ~/data --output ~/delays")
    delays_df = spark.read.parquet(f"{tmp_path}/delays")
    assert_rows_equal(delays_df, [(0, 1, 1 / 3), (1, 1, 2 / 3), (2, 1, 1.0)])
