"""Verify that each report with a DuckDB reference query returns the same rows as that query."""

import re
import sys

import pytest

from deckwise.plans.catalog import reports
from deckwise.scale.skew import MAX_GROUP_ROWS_KEY
from tests.comparing import assert_matches_sql, get_explain_plan

SQL_BY_REPORT = {
    name: statement
    for name, report in reports().items()
    if (
        statement := getattr(
            sys.modules[report.__module__], f"{name.upper()}_SQL", None
        )
    )
}


@pytest.mark.parametrize("name", SQL_BY_REPORT)
def test_matches_sql_on_typical_data(spark, data_dir, name):
    report_df = reports()[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_explain_plan(report_df)
    )
    assert_matches_sql(report_df, data_dir, SQL_BY_REPORT[name])


@pytest.mark.parametrize("name", SQL_BY_REPORT)
def test_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_matches_sql(reports()[name](spark, odd_dir), odd_dir, SQL_BY_REPORT[name])


@pytest.mark.parametrize(
    "name",
    [
        "analyze_games",
        "near_duplicate_games",
        "player_deck_spells",
        "player_win_streaks",
        "rank_all_decks",
    ],
)
def test_matches_sql_with_hot_keys_split_and_auto_broadcast_disabled(
    spark, odd_dir, configure, name
):
    configure(MAX_GROUP_ROWS_KEY, 12)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(reports()[name](spark, odd_dir), odd_dir, SQL_BY_REPORT[name])
