"""Build and read deck records: one row per deck with its statistics and set of player IDs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deckwise import schemas
from deckwise.functions.formats import stats_json
from deckwise.sources.commits import read_current_snapshot
from deckwise.sources.filesystem import require_paths_absent

# Rows are limited to 2 GB. Each ID adds up to 16 bytes of overhead for its offset and padding.
MAX_SET_BYTES = 2_000_000_000
_BYTES_PER_ID = 16


def to_records(
    deck_players_df: DataFrame, aggregations: Mapping[str, str]
) -> DataFrame:
    """Aggregate one row per ``deck`` and ``player`` into deck records, sorted by deck.

    ``aggregations`` maps each statistic's name to its SQL aggregate expression. If a player set
    would exceed the row size limit, the job fails with a descriptive error before collecting it.
    """
    set_bytes_sql = (
        f"sum(octet_length(player) + {_BYTES_PER_ID}) OVER (PARTITION BY deck)"
    )
    error_message_sql = "concat('the players of deck ', deck, ' do not fit one row; use the split layout')"
    size_check_sql = f"IF({set_bytes_sql} > {MAX_SET_BYTES}, raise_error({error_message_sql}), player)"
    agg_cols = [expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregations.items()]
    return (
        deck_players_df.repartitionByRange("deck")
        .withColumn("player", expr(size_check_sql))
        .groupBy("deck")
        .agg(*agg_cols, expr("sort_array(collect_list(player)) AS player_ids"))
        .sortWithinPartitions("deck")
    )


def records_to_stats(records_df: DataFrame) -> DataFrame:
    """Replace each record's ``player_ids`` array with a ``players`` count."""
    stats_df = records_df.withColumn("players", expr("bigint(size(player_ids))")).drop(
        "player_ids"
    )
    leading_cols = ("deck", *schemas.STATISTICS)
    return stats_df.select(
        *leading_cols, *(name for name in stats_df.columns if name not in leading_cols)
    )


def explode_record_players(records_df: DataFrame) -> DataFrame:
    """Explode deck records into one row per ``deck`` and ``player``."""
    return records_df.selectExpr("deck", "explode(player_ids) AS player")


def read_deck_records(spark: SparkSession, path: str) -> DataFrame:
    """Read deck records from plain Parquet files or a deck table."""
    return read_current_snapshot(spark, path, schemas.DECK_RECORDS)


def read_deck_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read the five statistics for each deck, from deck records or precomputed statistics."""
    stored_df = read_current_snapshot(
        spark, path, f"{schemas.DECK_RECORDS}, players BIGINT"
    )
    stats_df = stored_df.withColumn(
        "players", expr("coalesce(players, size(player_ids))")
    )
    return stats_df.select("deck", *schemas.STATISTICS)


def write_stats_json(stats_df: DataFrame, path: str) -> None:
    """Write deck statistics as JSON Lines. ``path`` must not already exist."""
    require_paths_absent(stats_df.sparkSession, path)
    stats_df.select(stats_json()).write.text(path)
