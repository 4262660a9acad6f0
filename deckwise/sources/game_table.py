"""The games table that new reports are incrementally merged into."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from deckwise import schemas
from deckwise.functions.dates import (
    is_in_days,
    split_at_largest_gaps,
    with_period_columns,
)
from deckwise.functions.expressions import exprs
from deckwise.scale.skew import join_skewed
from deckwise.sources.commits import Commit, CommitTable

_MAX_DATE_RANGES = 64


class GameTable(CommitTable):
    """A table of games tagged with their ``source``, partitioned by ``week`` and sorted by date.

    Games with an unparseable date have a null week. ``seq`` is a position within a single *load*,
    a batch of games appended together.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"source STRING, {schemas.GAMES}, load BIGINT, week DATE"
        super().__init__(spark, path, schema, partition_by=["week"], sort_by=["date"])

    def add_games(
        self, games_df: DataFrame, source: str, label: str | None = None
    ) -> Commit:
        """Append games without deduplicating them."""
        load_col = lit(len(self.commits())).cast("long").alias("load")
        tagged_df = games_df.select(
            lit(source).alias("source"), *schemas.GAME_COLUMNS, load_col
        )
        return self.add(with_period_columns(tagged_df, "week"), label)

    def read(self) -> DataFrame:
        return self.read_with_loads().drop("load")

    def read_with_loads(self) -> DataFrame:
        """Read all games with their ``load`` number, which increases with each load."""
        return super().read()

    def read_in_sequence(self) -> DataFrame:
        """Read all games with a globally unique ``seq``, offsetting each load past the last."""
        games_df = self.read_with_loads().fillna({"load": 0})
        load_bounds_df = games_df.groupBy("load").agg(
            *exprs("min(seq) AS low", "max(seq) + 1 AS high")
        )
        end_seq_sql = (
            "first(low) OVER (ORDER BY load) + sum(high - low) OVER (ORDER BY load)"
        )
        with_offsets_df = join_skewed(
            games_df,
            load_bounds_df.selectExpr("load", f"{end_seq_sql} - high AS shift"),
            "load",
        )
        return with_offsets_df.withColumn("seq", expr("seq + shift")).select(
            *schemas.GAME_COLUMNS
        )

    def read_weeks(self, weeks: Collection[str | None]) -> DataFrame:
        """Read games for the given weeks, pruning all other partitions."""
        return self.read().filter(is_in_days("week", weeks))

    def read_days_of(self, games_df: DataFrame) -> DataFrame:
        """Read a small superset of the stored games that share a date string with ``games_df``.

        Uses partition pruning on week and row group skipping on date. The distinct days are
        collected to the driver, which is safe because the calendar bounds their number.
        """
        day_sql = "IF(week IS NULL, NULL, left(date, 10))"
        affected_days = (
            with_period_columns(games_df, "week")
            .selectExpr(
                "string(week)",
                f"{day_sql} AS day",
                f"unix_date(date({day_sql})) AS number",
            )
            .distinct()
            .collect()
        )
        dates_by_epoch_day = {
            row.number: row.day for row in affected_days if row.day is not None
        }
        # In a valid date string the day is followed by "T", so "U" is an exclusive upper bound.
        range_predicates = [
            f"date > '{dates_by_epoch_day[first]}' AND date < '{dates_by_epoch_day[last]}U'"
            for first, last in split_at_largest_gaps(
                dates_by_epoch_day, _MAX_DATE_RANGES
            )
        ]
        stored_df = self.read_weeks({row.week for row in affected_days})
        dated_df = stored_df.filter("week IS NOT NULL").filter(
            " OR ".join(range_predicates) or "false"
        )
        return dated_df.union(stored_df.filter("week IS NULL"))
