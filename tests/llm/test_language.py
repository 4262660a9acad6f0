"""Test each language ID signal in isolation, and held-out accuracy. All pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, trim

from deckwise.llm import web
from deckwise.llm.language import (
    LanguageIdModel,
    extract_document_signals,
    fit_language_id_model,
    identify_languages,
    keep_known_languages,
    extract_page_signals,
)
from deckwise.llm.queries import in_fold, languages, read_table
from tests.builders import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.builders import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

EVIDENCE_SCHEMA = "key STRING, text STRING, declared STRING, host STRING"


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdModel:
    rng = random.Random(0)
    labels = enumerate(list(SYLLABLES) * 20)
    rows = [
        (doc_id, generate_prose(rng, 80, lang), lang, "", 0) for doc_id, lang in labels
    ]
    return fit_language_id_model(documents(spark, rows))


def test_falls_back_to_markup_and_host_when_text_is_uninformative(spark, model):
    rng = random.Random(1)
    host_langs = {
        "shop.a.example": "en",
        "blog.a.example": "fr",
        "b.example": "en",
        "c.test": "de",
    }
    host_langs |= {"www.d.example": "fr", "e.example": "en"}
    crawl_rows = [
        ("", generate_prose(rng, 30, lang), lang, host)
        for host, lang in host_langs.items()
    ] * 40
    test_rows = [
        ("host", "42", None, "blog.a.example"),
        ("domain", "42", None, "new.d.example"),
        ("suffix", "42", None, "new.test"),
        ("nothing", None, None, None),
        ("markup", "42", "de", None),
        ("text over all", generate_prose(rng, 60, "fr"), "de", "c.test"),
        (
            "foreign",
            "Съешь ещё этих мягких булок да выпей же чаю " * 3,
            "en",
            "b.example",
        ),
    ]
    result_df = identify_languages(
        with_conflicting_columns(
            make_df(spark, crawl_rows + test_rows, EVIDENCE_SCHEMA)
        ),
        model,
    )
    assert_rows_equal(
        result_df.filter("key <> ''").select("key", "language", "accepted"),
        [
            ("host", "fr", False),
            ("domain", "fr", False),
            ("suffix", "de", False),
            ("nothing", "en", False),
            ("markup", "de", False),
            ("text over all", "fr", True),
            ("foreign", "und", False),
        ],
    )


def test_prior_uses_hierarchical_smoothing(spark, model):
    german_rows = [
        ("", generate_prose(random.Random(2), 200, "de"), None, "www.a.example")
    ] * 5
    input_df = make_df(
        spark, [*german_rows, ("blank", "", None, "other.a.example")], EVIDENCE_SCHEMA
    )
    expected = 1 / 4
    for _level in ("all", "suffix", "domain"):
        expected = (5 + 10 * expected) / (5 + 10)
    result_df = identify_languages(input_df, model).filter("key = 'blank'")
    assert_rows_equal(result_df.select("language", "confidence"), [("de", expected)])


def test_extracts_text_declared_language_and_host_from_pages(spark):
    pages = [
        (
            1,
            "HTTPS://u:p@News.Shop.CO.uk:80/a",
            "<html LANG='pt-BR'><script>a='</p>'</script>x",
        ),
        (
            2,
            "//a.example?q=b.c",
            '<meta content="DE" http-equiv="Content-Language">y&amp;<!-- z',
        ),
        (3, "no address", '<html><p lang="fr">1 < 2'),
        (None, None, None),
    ]
    signals_df = extract_page_signals(
        make_df(spark, pages, "page_id INT, url STRING, html STRING")
    )
    host = col("host")
    assert_rows_equal(
        signals_df.select(
            trim("text"),
            "declared",
            host,
            web.extract_domain(host),
            web.extract_tld(host),
        ),
        [
            ("x", "pt", "news.shop.co.uk", "shop.co.uk", "uk"),
            ("y", "de", "a.example", "a.example", "example"),
            ("1 < 2", None, None, None, None),
            (None, None, None, None, None),
        ],
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    fitted_model = fit_language_id_model(docs.filter(~in_fold(2, 0)))
    predictions_df = identify_languages(
        extract_document_signals(docs.filter(in_fold(2, 0))), fitted_model
    )
    labelled_df = predictions_df.join(docs, col("key.doc_id") == docs["doc_id"])
    assert (
        labelled_df.agg(expr("avg(int(language = lang AND accepted))")).first()[0]
        > 0.99
    )


def test_max_languages_keeps_most_frequent_labels(spark):
    rows = [(doc_id, "some words", lang, "", 0) for doc_id, lang in enumerate("ccbdda")]
    assert fit_language_id_model(documents(spark, rows), max_languages=2).languages == [
        *"cd",
        "und",
    ]


def test_returns_one_row_per_document_and_page(spark, data_root):
    dataset_dir = f"{data_root}/sf0.001"
    counts = [
        read_table(spark, dataset_dir, name).count() for name in ("documents", "pages")
    ]
    result_df = languages(spark, dataset_dir).selectExpr(
        "count(DISTINCT doc_id)",
        "count(DISTINCT page_id)",
        "count(*)",
        "count(declared)",
    )
    assert collect_sorted_rows(result_df) == [(*counts, sum(counts), counts[1])]


def test_keeps_text_ambiguous_between_two_target_languages(spark, model):
    ambiguous_model = LanguageIdModel(
        ["en", "sco", "und"], np.take(model.log_probabilities, [1, 1, 3], axis=1)
    )
    docs = documents(
        spark, [(1, generate_prose(random.Random(3), 50), None, None, None)]
    )
    assert keep_known_languages(docs, ambiguous_model).count() == 1
    assert keep_known_languages(docs, ambiguous_model, wanted=["en"]).count() == 0


def test_language_filter_handles_edge_cases(spark, model):
    # Exclude very short texts: one or two words can match some language, so the result is ambiguous.
    rows = [row for row in make_edge_case_rows() if row[0] not in (-17, -16, -15)]
    docs = documents(spark, rows)
    english_rows = [row for row in rows if len((row[1] or "").split()) > 10]
    assert_rows_equal(
        keep_known_languages(docs, model),
        collect_sorted_rows(documents(spark, english_rows)),
    )
    assert collect_sorted_rows(keep_known_languages(docs.limit(0), model)) == []
    untrained_model = fit_language_id_model(docs.withColumn("lang", lit(None)))
    assert keep_known_languages(docs, untrained_model).count() == len(rows)
