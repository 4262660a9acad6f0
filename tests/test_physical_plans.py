"""Check the physical plan properties that performance at scale depends on."""

import re
from itertools import combinations

import pytest

from deckwise.functions.cards import format_card_set, explode_combinations
from deckwise.operators.ranking import top_decks
from deckwise.plans import cards, decks, estimates, leaderboards, matchups
from deckwise.scale.skew import join_skewed
from deckwise.sources.dataset import read_past_deck_stats
from tests.builders import make_deck
from tests.comparing import get_explain_plan, collect_sorted_rows


def test_deck_stats_use_one_scan_and_two_shuffles_with_partial_aggregation(
    spark, data_dir
):
    plan = get_explain_plan(decks.deck_stats_weekly(spark, data_dir))
    assert plan.count("FileScan") == 1 and plan.count("RLIKE") == 1
    assert (
        len(re.findall(r"Exchange.*\n.*partial_", plan)) == plan.count("Exchange") == 2
    )


@pytest.mark.parametrize(
    "report", [matchups.draw_rule_impact, cards.card_weekly_trends, cards.card_counters]
)
def test_unused_nested_fields_are_pruned(spark, data_dir, report):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", get_explain_plan(report(spark, data_dir), "formatted")
    )
    assert "cards" in read_schema
    assert not re.search("id|strength|clan_trophies|seq", read_schema)


def test_leaderboards_push_down_filters_and_limit_before_shuffle(spark, data_dir):
    overall_plan = get_explain_plan(
        leaderboards.top_decks_by_confidence(spark, data_dir), "formatted"
    )
    assert (
        "TakeOrderedAndProject" in overall_plan
        and "GreaterThanOrEqual(games,10)" in overall_plan
    )
    assert "player_ids" not in overall_plan
    per_group_plan = get_explain_plan(
        leaderboards.top_decks_all_criteria(spark, data_dir)
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", per_group_plan)


def test_period_filter_prunes_to_one_partition(spark, odd_dir):
    published_df = decks.publish_deck_stats_all_grains(spark, odd_dir)
    week_df = published_df.filter("grain = 'week' AND period_start = DATE '2024-12-30'")
    files = week_df.inputFiles()
    assert files and all(
        "/grain=week/period_start=2024-12-30/" in file for file in files
    )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "least(id, 5000) AS key"
    )
    joined_df = join_skewed(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    ).selectExpr("sum(id * count)")
    joined_df.collect()
    assert "skew=true" in get_explain_plan(joined_df)


def test_stored_decks_are_ranked_without_a_shuffle(spark, data_dir):
    plan = get_explain_plan(top_decks(read_past_deck_stats(spark, data_dir)))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize("sizes", [range(1, 9), range(2, 5), range(7, 8)])
def test_explode_combinations_generates_only_requested_sizes(spark, sizes):
    card_ids = [0, 1, 10, 11, 50, 77, 98, 99]
    combinations_df = explode_combinations(
        spark.range(1).selectExpr(f"id + 1{make_deck(card_ids)} card_set"), sizes
    )
    assert (
        "Filter" not in get_explain_plan(combinations_df)
        and get_explain_plan(combinations_df).count("Generate") == 1
    )
    expected = sorted(
        (make_deck(subset),)
        for size in sizes
        for subset in combinations(card_ids, size)
    )
    assert (
        collect_sorted_rows(combinations_df.select(format_card_set("combination")))
        == expected
    )


def test_popularity_sketches_are_merged_in_two_stages(spark, data_dir):
    exchanges = re.findall(
        r"Exchange.*", get_explain_plan(estimates.approx_popular_decks(spark, data_dir))
    )
    assert ["lane" in exchange for exchange in exchanges] == [False, True]
