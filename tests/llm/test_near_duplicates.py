"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from deckwise.llm import collisions, near_duplicates
from deckwise.llm.arrays import splitmix64
from deckwise.llm.minhash import match_threshold, compute_signatures
from deckwise.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from deckwise.llm.queries import DUPLICATE_GROUPS_SQL, duplicate_groups
from tests.builders import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.builders import (
    make_document_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
)


def test_duplicate_groups_match_reference_sql(spark, data_dir):
    expected = brute_force.run_sql(data_dir, "documents", DUPLICATE_GROUPS_SQL)
    assert_rows_equal(duplicate_groups(spark, data_dir), expected)


def test_handles_chains_borderline_pairs_boilerplate_and_edge_cases(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(0)
    base_text = generate_prose(rng, 150)
    boilerplate = generate_prose(rng, 100)
    chain = [generate_prose(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 3))
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *(replace_random_words(rng, base_text, rng.randrange(9)) for _ in range(120)),
        *(
            f"{boilerplate} {generate_prose(rng, rng.randrange(10, 40))}"
            for _ in range(40)
        ),
        *chain,
        " ".join(unique_words),
        " ".join(
            unique_words[:79]
        ),  # Shares 75 of the full text's 100 shingles: a match
        " ".join(unique_words[26:]),  # Shares 74 of 100: below the threshold
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), NearDuplicateConfig(tile_nodes=16)
    )
    assert_rows_equal(
        groups_df.drop("doc_key"), brute_force.find_duplicate_groups(rows)
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        row[:1]
        for row in brute_force.find_duplicate_groups(make_edge_case_rows())
        if row[3]
    ]
    assert_rows_equal(deduplicated_df.select("doc_id"), expected)


def test_avoids_all_pairs_comparison_for_duplicates_near_misses_and_templates(
    spark, monkeypatch
):
    pair_counts = []

    def with_pair_counting(find_matches):
        def wrapper(*args):
            tiles_df = find_matches(*args)
            pair_counts.append(tiles_df.agg(F.sum(size("partners"))).first()[0] or 0)
            return tiles_df

        return wrapper

    for name in ("head_matches", "open_matches"):
        monkeypatch.setattr(
            near_duplicates, name, with_pair_counting(getattr(collisions, name))
        )
    rng = random.Random(1)
    base_words = generate_prose(rng, 200).split()
    template = generate_prose(rng, 100)
    duplicates = [
        replace_random_words(rng, " ".join(base_words), i % 3) for i in range(3000)
    ]
    near_misses = [
        " ".join(base_words[:165] + [f"s{n}-{pos}" for pos in range(35)])
        for n in range(300)
    ]
    templated_pages = [
        " ".join([template, *(f"p{n}-{pos}" for pos in range(20))]) for n in range(1000)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, make_document_rows(duplicates + near_misses + templated_pages))
    )
    assert collect_sorted_rows(groups_df.groupBy("group_size").count()) == [
        (1, 1300),
        (3000, 3000),
    ]
    assert sum(pair_counts) < 3 * 3000


def test_inverted_index_join_emits_each_matching_pair_once(spark):
    rng = np.random.default_rng(0)
    signatures = (1 + rng.geometric(0.6, (150, 12))) * 256 + np.arange(12)
    signatures_df = make_df(
        spark, enumerate(signatures.tolist()), "node BIGINT, signature ARRAY<BIGINT>"
    )
    candidates_df = collisions.find_candidates(signatures_df, 8).selectExpr(
        "*", "least(node, 90) AS component", "node % 3 AS size", "node % 7 - 1 AS reach"
    )
    tiles_df = collisions.open_matches(candidates_df, 8, tile_nodes=10)
    pairs_df = tiles_df.selectExpr("node", "explode(partners)")
    assert sorted(tuple(sorted(pair)) for pair in collect_sorted_rows(pairs_df)) == [
        (a, b)
        for a in range(90)
        for b in range(a + 1, 150)
        if (signatures[a] == signatures[b]).sum() >= 8
        and a % 3 < b % 7
        and b % 3 < a % 7
    ]


def test_minhash_match_counts_have_binomial_mean_and_std():
    # 2,000 pairs of 70-element sets with 60 elements in common: a Jaccard similarity of 0.75.
    elements = (
        np.arange(2000)[:, None, None] * 80 + np.array([[0], [10]]) + np.arange(70)
    )
    hashes = splitmix64(elements.ravel().astype(np.uint64) + 1)
    signature_pairs = compute_signatures(hashes, np.arange(4001) * 70, 128)[0].reshape(
        2000, 2, 128
    )
    match_counts = (signature_pairs[:, 0] == signature_pairs[:, 1]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(96, abs=0.4)
    assert match_counts.std() == pytest.approx((128 * 0.75 * 0.25) ** 0.5, abs=0.3)


def test_match_threshold_follows_binomial_tail():
    assert match_threshold(4, 0.5, miss_rate=5 / 16) == 2
    assert match_threshold(4, 0.5, miss_rate=4 / 16) == 1
    assert match_threshold(128, 1.0, miss_rate=1e-6) == 128
    with pytest.raises(ValueError, match="miss rate"):
        match_threshold(4, 0.5, miss_rate=1e-6)
