"""End-to-end pipelines from raw log files to published tables."""

from pyspark.sql import DataFrame, SparkSession

from deckwise import schemas
from deckwise.jobs.cleaning import classify_files, report_rejects
from deckwise.jobs.publishing import publish_boards_from_stats, publish_stats_from_games
from deckwise.operators.dedup import dedup_games
from deckwise.operators.ranking import (
    DEFAULT_LEADERBOARD_SIZE,
    DEFAULT_CRITERION,
    MIN_GAMES,
    build_leaderboard_index,
    get_score_expr,
    top_decks,
)
from deckwise.operators.stats import deck_stats
from deckwise.operators.validation import select_accepted_games, select_rejected_lines
from deckwise.scale.scratch import scratch_scope
from deckwise.scale.top import require_positive
from deckwise.sources.commits import CommitTable
from deckwise.sources.filesystem import require_paths_absent
from deckwise.sources.games import write_games_text
from deckwise.sources.serving import publish_table
from deckwise.sources.text_files import fingerprint


def rank_log(
    spark: SparkSession,
    source: str,
    work_dir: str,
    table: str,
    criterion: str = DEFAULT_CRITERION,
    k: int = DEFAULT_LEADERBOARD_SIZE,
    min_games: int = MIN_GAMES,
    text_output: str | None = None,
) -> DataFrame:
    """Clean, aggregate and rank a log, overwrite ``table`` with the leaderboard, and return it.

    Rejected lines, games and deck statistics are checkpointed in ``work_dir``. A rerun with the
    same ``work_dir`` reuses completed stages unless the log files have changed. If ``text_output``
    is given, it must not exist, and the cleaned games are written there as text in a final step.
    """
    get_score_expr(criterion)
    require_positive(k)
    if text_output is not None:
        require_paths_absent(spark, text_output)
    commit_label = fingerprint(spark, source)
    rejected_table = CommitTable(spark, f"{work_dir}/rejected", schemas.REJECTED_LINES)
    games_table = CommitTable(spark, f"{work_dir}/games", schemas.GAMES)
    stats_table = CommitTable(spark, f"{work_dir}/stats", schemas.DECK_STATS)

    with scratch_scope(spark):
        if not games_table.has(commit_label):
            classified_df = classify_files(spark, source)
            rejected_table.replace(
                select_rejected_lines(classified_df, "file_name"), commit_label
            )
            games_table.replace(
                dedup_games(select_accepted_games(classified_df)), commit_label
            )
    stats_table.replace(deck_stats(games_table.read_label(commit_label)), commit_label)
    report_rejects(rejected_table.read_label(commit_label))
    leaderboard_df = top_decks(
        stats_table.read_label(commit_label), criterion, k, min_games
    )
    published_df = publish_table(leaderboard_df, table, f"{work_dir}/leaderboard")
    if text_output is not None:
        write_games_text(games_table.read_label(commit_label), text_output)
    return published_df


def build_site(
    spark: SparkSession,
    source: str,
    text_output: str,
    stats_table: str,
    boards_table: str,
    k: int = DEFAULT_LEADERBOARD_SIZE,
    min_games: int = MIN_GAMES,
) -> DataFrame:
    """Build a website's serving data from a log and return the leaderboard index.

    The cleaned games are written as text to ``text_output``, which must not exist. The two tables
    are overwritten with the weekly, monthly and all-time statistics and leaderboards.
    """
    require_positive(k)
    require_paths_absent(spark, text_output)
    with scratch_scope(spark):
        classified_df = classify_files(spark, source)
        report_rejects(select_rejected_lines(classified_df))
        games_df = dedup_games(select_accepted_games(classified_df))
        stats_df = publish_stats_from_games(games_df, stats_table)
        leaderboards_df = publish_boards_from_stats(
            stats_df, boards_table, k, min_games
        )
        write_games_text(games_df, text_output)
    return build_leaderboard_index(stats_df, leaderboards_df)
