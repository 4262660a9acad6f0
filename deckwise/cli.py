"""Command-line interface. Each command is a function whose parameters become CLI arguments."""

import argparse
import csv
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deckwise import schemas
from deckwise.jobs import (
    analysis,
    cleaning,
    end_to_end,
    incremental,
    publishing,
    retraction,
)
from deckwise.operators.ranking import CRITERIA
from deckwise.plans.catalog import reports
from deckwise.session import build_session
from deckwise.sources.deck_records import (
    read_deck_records,
    read_deck_stats,
    write_stats_json,
)
from deckwise.sources.filesystem import read_parquet, require_paths_absent
from deckwise.sources.game_table import GameTable
from deckwise.sources.games import read_games, write_games_by_month, write_games_text
from deckwise.sources.text_files import fingerprint
from deckwise.streaming.base import arriving_games, arriving_reports
from deckwise.streaming.games import (
    StreamingCardUsage,
    StreamingDeckStats,
    StreamingWeeklyLeaderboards,
)
from deckwise.streaming.reports import MatchCleaner, RejectMonitor, ReportPairing
from deckwise.streaming.sessions import StreamingSessions

STREAMS = {
    "clean": (MatchCleaner, arriving_reports),
    "rejects": (RejectMonitor, arriving_reports),
    "pairs": (ReportPairing, arriving_reports),
    "deck-stats": (StreamingDeckStats, arriving_games),
    "weekly-boards": (StreamingWeeklyLeaderboards, arriving_games),
    "card-usage": (StreamingCardUsage, arriving_games),
    "sessions": (StreamingSessions, arriving_games),
}


def _export_games(spark: SparkSession, source: str, output: str) -> None:
    """Write typed games as text lines ordered by date."""
    write_games_text(read_games(spark, source), output)


def _export_stats(spark: SparkSession, source: str, output: str) -> None:
    """Write deck records as JSON lines."""
    write_stats_json(read_deck_stats(spark, source), output)


def _write_partitioned_by_month(spark: SparkSession, source: str, output: str) -> None:
    """Write typed games partitioned by month."""
    write_games_by_month(read_games(spark, source), output)


def _init_game_table(spark: SparkSession, source: str, game_table: str) -> None:
    """Initialize a game table from typed games."""
    require_paths_absent(spark, game_table)
    GameTable(spark, game_table).add_games(read_games(spark, source), "stored")


def _merge(spark: SparkSession, source: str, game_table: str) -> dict[str, int]:
    """Merge raw log files into a game table, inserting only new matches."""
    classified_df = cleaning.classify_files(spark, source)
    table = GameTable(spark, game_table)
    return incremental.merge_log(
        classified_df, table, source=fingerprint(spark, source)
    )


def _refresh_weekly_stats(
    spark: SparkSession, game_table: str, weekly_table: str
) -> list[str]:
    """Recompute weekly statistics for the weeks with new games."""
    stats_table = incremental.weekly_stats_table(spark, weekly_table)
    return incremental.refresh_weekly_stats(GameTable(spark, game_table), stats_table)


def _init_deck_table(spark: SparkSession, source: str, deck_table: str) -> None:
    """Initialize a deck table from deck records."""
    require_paths_absent(spark, deck_table)
    incremental.deck_table(spark, deck_table).replace(read_deck_records(spark, source))


def _upsert_decks(
    spark: SparkSession, source: str, deck_table: str, batch: str
) -> None:
    """Aggregate typed games by deck and upsert the results into a deck table."""
    target_table = incremental.deck_table(spark, deck_table)
    incremental.upsert_decks(read_games(spark, source), target_table, batch)


def _retract_invalid_games(
    spark: SparkSession, game_table: str, deck_table: str, catalog: str
) -> None:
    """Delete games that fail data quality checks and correct the affected deck records."""
    retraction.retract_invalid_games(
        GameTable(spark, game_table),
        retraction.corrected_deck_table(spark, deck_table),
        read_parquet(spark, schemas.CARD_CATALOG, catalog),
    )


def _run_stream(
    spark: SparkSession,
    stream: str,
    source: str,
    work_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run a streaming job over a directory of incoming Parquet files."""
    job_class, read_stream = STREAMS[stream]
    job = job_class(spark, work_dir)
    job.start(read_stream(spark, source, files_per_batch), interval).awaitTermination()
    return job.result()


def _run_report(
    spark: SparkSession, report: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a built-in report on a dataset directory and print it or write it as Parquet."""
    if output is None:
        return reports()[report](spark, data_dir)
    require_paths_absent(spark, output)
    reports()[report](spark, data_dir).write.parquet(output)
    return None


COMMANDS: dict[str, Callable] = {
    "clean": cleaning.clean_log,
    "analyze": analysis.analyze,
    "rank": publishing.publish_board,
    "run": end_to_end.rank_log,
    "publish-stats": publishing.publish_period_stats,
    "publish-boards": publishing.publish_period_boards,
    "site": end_to_end.build_site,
    "lookup": publishing.read_ranks,
    "page": publishing.read_board,
    "export-board": publishing.export_board,
    "export-stats": _export_stats,
    "export-games": _export_games,
    "archive-log": cleaning.archive_log,
    "import-games": cleaning.import_text,
    "store-by-month": _write_partitioned_by_month,
    "load-games": _init_game_table,
    "merge": _merge,
    "refresh": _refresh_weekly_stats,
    "load-decks": _init_deck_table,
    "upsert": _upsert_decks,
    "retract": _retract_invalid_games,
    "stream": _run_stream,
    "report": _run_report,
}

_ARGUMENTS = {
    "source": {"help": "input file or folder"},
    "output": {"help": "output folder; it must not exist"},
    "work_dir": {"help": "folder for progress and results; use it again to resume"},
    "data_dir": {"help": "dataset folder"},
    "table": {"help": "name of a table in the session's catalog"},
    "stats_table": {"help": "name of the table of statistics"},
    "boards_table": {"help": "name of the table of boards"},
    "text_output": {"help": "folder for the kept games as text; it must not exist"},
    "layout": {"choices": analysis.LAYOUTS, "help": "default: %(default)s"},
    "catalog": {"help": "the card catalog, as Parquet"},
    "grain": {"choices": publishing.BOARD_GRAINS},
    "period": {
        "type": datetime.date.fromisoformat,
        "help": "first day of the week or month",
    },
    "location": {"help": "folder for the table's files, instead of the warehouse"},
    "game_table": {"help": "folder of a game table"},
    "weekly_table": {"help": "folder of the weekly statistics"},
    "deck_table": {"help": "folder of a deck table"},
    "batch": {"help": "name of this batch of games; a name counts only once"},
    "criterion": {"choices": list(CRITERIA), "help": "default: %(default)s"},
    "k": {"type": int, "help": "ranks per board (default: %(default)s)"},
    "min_games": {
        "type": int,
        "help": "games needed to be ranked (default: %(default)s)",
    },
    "first": {"type": int, "help": "first rank"},
    "last": {"type": int, "help": "last rank"},
    "default_clan": {"type": int, "help": "read missing clan trophies as this value"},
    "stream": {"choices": list(STREAMS)},
    "interval": {"help": "keep running and look for files this often, e.g. '1 minute'"},
    "files_per_batch": {"type": int, "help": "most files in one batch"},
    "report": {
        "choices": list(reports()),
        "metavar": "report",
        "help": "one of %(choices)s",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Required parameters are positional; those with defaults are options."""
    parser = argparse.ArgumentParser(
        prog="deckwise", description="Card game match analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        description = inspect.getdoc(handler).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            arg_spec = _ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_spec)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(option, default=parameter.default, **arg_spec)
    return parser


def _print_rows(df: DataFrame) -> None:
    """Print all rows as TSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    string_df = df.select(*(df[name].cast("string") for name in df.columns))
    writer.writerows(string_df.toLocalIterator())


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its result."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    handler = COMMANDS[args.pop("command")]
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("deckwise").setLevel(logging.INFO)
    try:
        result = handler(spark or build_session(), **args)
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"deckwise: {exc}\n")
    if isinstance(result, DataFrame):
        _print_rows(result)
    elif result is not None:
        print(result)
