"""End-to-end tests of the batch jobs on synthetic logs, including interrupted runs."""

from datetime import date

import pytest

from deckwise.jobs import end_to_end
from deckwise.jobs.publishing import publish_board
from deckwise.operators.ranking import top_decks
from deckwise.operators.stats import deck_stats
from deckwise.sources.games import read_games
from tests.brute_force import find_blocking_games
from tests.builders import Game, make_games_df, make_edge_case_games
from tests.comparing import assert_rows_equal, collect_sorted_rows

GAMES = [
    game._replace(seq=seq) for seq, game in enumerate(make_edge_case_games(300), 1)
]
DEDUPLICATED_GAMES = [
    GAMES[seq - 1]
    for seq, blocked_by in find_blocking_games(GAMES).items()
    if blocked_by is None
]


@pytest.fixture
def log_dir(tmp_path) -> str:
    lines = [game.report() for game in GAMES] + ["", "[1]", Game(0).report(["clanTr"])]
    log_path = tmp_path / "log"
    log_path.mkdir()
    (log_path / "day-2.jsonl").write_text("\n".join(lines[100:]))
    (log_path / "day-1.jsonl").write_text("\r\n".join(lines[:100]))
    return str(log_path)


def stop(*_):
    raise InterruptedError("stopped by the test")


def test_interrupted_run_resumes_unless_log_changes(
    spark, tmp_path, log_dir, monkeypatch
):
    def run_job():
        work_dir = str(tmp_path / "w[1]")
        return end_to_end.rank_log(
            spark, log_dir, work_dir, "resumed", "games", min_games=1
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "deck_stats", stop)
        run_job()
    assert not spark.catalog.tableExists("resumed")
    with monkeypatch.context() as patch:
        patch.setattr(end_to_end, "classify_files", stop)
        expected_df = top_decks(
            deck_stats(make_games_df(spark, DEDUPLICATED_GAMES)), "games", min_games=1
        )
        assert_rows_equal(run_job(), collect_sorted_rows(expected_df))

    (tmp_path / "log/day-3.jsonl").write_text(
        Game(0, "another day", cards1="new").report()
    )
    assert run_job().filter("deck = 'new'").count() == 1


def test_build_site_writes_deduplicated_games_as_text_and_replaces_tables(
    spark, tmp_path, log_dir
):
    end_to_end.rank_log(
        spark, log_dir, f"{tmp_path}/work", "texted", text_output=f"{tmp_path}/a"
    )
    index_df = end_to_end.build_site(
        spark, log_dir, f"{tmp_path}/b", "site_stats", "site_boards", k=1
    )
    lines = collect_sorted_rows(spark.read.text(f"{tmp_path}/a"))
    assert (
        len(lines) == len(DEDUPLICATED_GAMES)
        and collect_sorted_rows(spark.read.text(f"{tmp_path}/b")) == lines
    )
    assert (
        collect_sorted_rows(
            index_df.filter("grain = 'all'").select("matches", "ranked")
        )
        == [(len(DEDUPLICATED_GAMES), 1)] * 6
    )
    with pytest.raises(FileExistsError):
        end_to_end.build_site(
            spark, log_dir, f"{tmp_path}/b", "site_stats", "site_boards"
        )

    (tmp_path / "one.jsonl").write_text(Game(0, "undated").report())
    tables = ("site_stats", "site_boards")
    index_df = end_to_end.build_site(
        spark, f"{tmp_path}/one.jsonl", f"{tmp_path}/c", *tables
    )
    assert (
        collect_sorted_rows(index_df.drop("criterion"))
        == [("all", None, 1, 2, 0, None, None)] * 6
    )
    assert [spark.table(table).count() for table in tables] == [2, 0]


def test_unknown_criterion_raises_before_any_write(spark, tmp_path, log_dir, data_dir):
    work_dir = tmp_path / "work"
    decks_path = f"{data_dir}/past_decks.parquet"
    with pytest.raises(ValueError, match="unknown criterion"):
        end_to_end.rank_log(spark, log_dir, str(work_dir), "refused", "Ratio")
    with pytest.raises(ValueError, match="unknown criterion"):
        publish_board(spark, decks_path, "refused", "", location=str(work_dir))
    assert not work_dir.exists() and not spark.catalog.tableExists("refused")
