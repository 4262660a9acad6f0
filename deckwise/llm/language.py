"""Language identification by Bayesian fusion of text, markup and URL signals.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The first factor is a character n-gram model. The other two are estimated from the corpus itself by
summing the text-only predictions (soft votes) in each group. This measures how often a declared
language is correct, and the language distribution of each TLD, domain and host. Each level is
smoothed towards its parent, and a row's own vote is excluded from its prior (leave-one-out). Long
texts are therefore classified mostly by their content, while short ones rely more on the priors.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, desc, lit
from pyspark.sql.types import StructType

from deckwise.llm import web
from deckwise.llm.arrays import (
    from_list_array,
    segment_mean,
    segment_sum,
    to_list_array,
)
from deckwise.llm.frames import doc_key, filter_by_key, map_texts, materialize
from deckwise.llm.learning import softmax
from deckwise.llm.sampling import sample_texts
from deckwise.llm.words import TokenizedTexts
from deckwise.scale.skew import with_join_hint

UNKNOWN_LANGUAGE = "und"
MIN_CONFIDENCE = 0.65

_LETTER_CLASSES = r"\pL\pM"
_NGRAM_SIZES = (2, 3, 4)
_NUM_BUCKETS = 1 << 17
_SMOOTHING_MASS = 0.05
# Weight of the parent level in votes, and the prior probability that a declaration is correct.
_PRIOR_PSEUDOCOUNT = 10.0
_DECLARED_LANGUAGE_WEIGHT = 0.9
_HOST_LEVELS = ("suffix", "domain", "host")
_PREDICTION_SCHEMA = (
    "language string, confidence double, text_language string, wanted_share double"
)


@dataclass(frozen=True)
class LanguageIdModel:
    """Log probabilities indexed by n-gram bucket and language.

    The last language is ``UNKNOWN_LANGUAGE``. Its n-gram distribution is uniform, so it scores
    highest on texts that match no other language.
    """

    languages: list[str]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's likelihoods, normalized to sum to one, and its word count.

        A word's n-grams are highly correlated, so they are averaged into a single observation.
        """
        tokenized = TokenizedTexts.folded(texts, _LETTER_CLASSES)
        buckets, offsets = tokenized.subwords(_NGRAM_SIZES, _NUM_BUCKETS)
        log_likelihoods = [
            segment_sum(
                segment_mean(chunk[buckets], offsets)[tokenized.ids], tokenized.offsets
            )
            for chunk in np.split(
                self.log_probabilities, range(8, len(self.languages), 8), axis=1
            )
        ]
        return softmax(np.hstack(log_likelihoods, dtype=np.float64)), tokenized.lengths


def fit_language_id_model(
    docs: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 4 << 20,
    max_languages: int = 200,
) -> LanguageIdModel:
    """Fit a language ID model on ``(doc_id, lang, text)`` rows, using ``lang`` as the label.

    The training sample is limited to ``max_rows`` untruncated texts and ``max_bytes``, drawn from
    the ``max_languages`` most frequent labels. The model takes half a megabyte per language. Rows
    with a null label are ignored.
    """
    labels = docs.selectExpr("doc_id", "string(lang) AS label").filter(
        col("label") != UNKNOWN_LANGUAGE
    )
    top_labels = (
        labels.groupBy("label")
        .count()
        .sort(desc("count"), "label")
        .limit(max_languages)
    )
    labels = labels.join(broadcast(top_labels), "label", "semi")
    sample = sample_texts(docs, labels, max_rows, max_bytes).toArrow()
    ngram_probs = {}
    for language in sorted(set(sample["label"].to_pylist())):
        texts = (
            sample["text"].filter(pc.equal(sample["label"], language)).combine_chunks()
        )
        tokenized = TokenizedTexts.folded(texts, _LETTER_CLASSES)
        buckets, offsets = tokenized.subwords(_NGRAM_SIZES, _NUM_BUCKETS)
        counts = np.bincount(
            buckets,
            np.repeat(np.bincount(tokenized.ids), np.diff(offsets)),
            _NUM_BUCKETS,
        )
        if counts.any():
            ngram_probs[language] = (
                1 - _SMOOTHING_MASS
            ) * counts / counts.sum() + _SMOOTHING_MASS / _NUM_BUCKETS
    ngram_probs[UNKNOWN_LANGUAGE] = np.full(_NUM_BUCKETS, 1 / _NUM_BUCKETS)
    return LanguageIdModel(
        list(ngram_probs),
        np.log(np.column_stack(list(ngram_probs.values())), dtype=np.float32),
    )


def identify_languages(
    signals: DataFrame,
    model: LanguageIdModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Predict the language of each ``(key, text, declared, host)`` row, ignoring other columns.

    The output columns are ``key``, ``language``, ``confidence`` (its posterior probability),
    ``text_language`` (the text-only prediction), ``declared`` and ``accepted``. A row is accepted
    if its text contains letters and the combined posterior of the ``wanted`` languages (all known
    languages by default) is at least ``min_confidence``.

    A null declared language or host contributes no evidence. A text that is null or has no letters
    does not vote and is classified from its other signals. Duplicate rows each vote, and ties are
    broken alphabetically. Texts are never truncated, and empty input returns no rows.
    """
    num_languages = len(model.languages)

    def compute_votes(texts: pa.Array) -> list:
        likelihoods, word_counts = model.likelihoods(texts)
        votes = likelihoods * (word_counts > 0)[:, None]
        return [
            to_list_array(votes.ravel(), np.arange(len(texts) + 1) * num_languages),
            word_counts > 0,
        ]

    inputs = signals.select("key", "declared", "host", "text")
    row_votes = materialize(
        map_texts(inputs, compute_votes, "votes array<double>, has_words boolean")
    )

    def sum_votes(df: DataFrame, *keys: str) -> DataFrame:
        sums = (
            coalesce(F.sum(col("votes")[i]), lit(0.0)) for i in range(num_languages)
        )
        return df.groupBy(*keys).agg(array(*sums).alias("votes"))

    host = col("host")
    features = row_votes.withColumns(
        {"domain": web.extract_domain(host), "suffix": web.extract_tld(host)}
    )
    group_votes = materialize(sum_votes(features, "declared", *_HOST_LEVELS))
    global_totals = np.array(sum_votes(group_votes).first().votes)
    declared_totals = np.array(
        sum_votes(group_votes.filter("declared IS NOT NULL")).first().votes
    )
    for join_key in ("declared", *_HOST_LEVELS):
        votes_by_key = materialize(
            sum_votes(group_votes, join_key).withColumnRenamed(
                "votes", f"{join_key}_votes"
            )
        )
        features = features.join(with_join_hint(votes_by_key), join_key, "left")

    passthrough_schema = row_votes.select("key", "declared", "has_words").schema
    passthrough_cols = passthrough_schema.names
    languages = model.languages
    is_wanted = np.isin(languages, languages[:-1] if wanted is None else list(wanted))

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prediction_cols = _combine_signals(
                batch, languages, is_wanted, global_totals, declared_totals
            )
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols} | prediction_cols
            )

    predictions = features.mapInArrow(
        predict_batches,
        StructType([*passthrough_schema, *StructType.fromDDL(_PREDICTION_SCHEMA)]),
    )
    accepted = (col("has_words") & (col("wanted_share") >= min_confidence)).alias(
        "accepted"
    )
    return predictions.select(
        "key", "language", "confidence", "text_language", "declared", accepted
    )


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Build ``identify_languages`` input from ``(page_id, url, html)`` rows, keyed by page ID."""
    return pages.select(
        col("page_id").alias("key"),
        web.extract_visible_text(col("html")).alias("text"),
        web.extract_declared_language(col("html")).alias("declared"),
        web.extract_host(col("url")).alias("host"),
    )


def extract_document_signals(docs: DataFrame) -> DataFrame:
    """Build ``identify_languages`` input from ``(doc_id, source, text)`` rows, keyed by
    ``doc_key``. The declared language is null, and ``source`` is used as the host."""
    return docs.select(
        doc_key(docs).alias("key"),
        "text",
        lit(None).cast("string").alias("declared"),
        col("source").cast("string").alias("host"),
    )


def keep_known_languages(
    docs: DataFrame,
    model: LanguageIdModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Filter to the documents accepted by ``identify_languages``, preserving all columns.

    If the model has no trained languages, all documents are kept.
    """
    if model.languages == [UNKNOWN_LANGUAGE]:
        return docs
    predictions = identify_languages(
        extract_document_signals(docs), model, wanted, min_confidence
    )
    return filter_by_key(
        docs, predictions.filter("NOT accepted").selectExpr("key AS doc_key"), "anti"
    )


def _combine_signals(
    batch: pa.RecordBatch,
    languages: list[str],
    is_wanted: np.ndarray,
    global_totals: np.ndarray,
    declared_totals: np.ndarray,
) -> dict[str, pa.Array]:
    num_languages = len(languages)
    labels = pa.array(languages)
    row_votes = from_list_array(batch["votes"])[0].reshape(-1, num_languages)

    def leave_one_out_votes(group_col: str) -> np.ndarray:
        votes = np.zeros_like(row_votes)
        in_group = batch[f"{group_col}_votes"].is_valid().to_numpy(zero_copy_only=False)
        votes[in_group] = from_list_array(batch[f"{group_col}_votes"].drop_null())[
            0
        ].reshape(-1, num_languages)
        return np.maximum(votes - row_votes, 0)

    prior = np.full_like(row_votes, 1 / num_languages)
    for votes in (
        np.maximum(global_totals - row_votes, 0),
        *map(leave_one_out_votes, _HOST_LEVELS),
    ):
        prior = (votes + _PRIOR_PSEUDOCOUNT * prior) / (
            votes.sum(axis=1, keepdims=True) + _PRIOR_PSEUDOCOUNT
        )

    is_declared = batch["declared"].to_numpy(zero_copy_only=False)[:, None] == np.array(
        languages
    )
    declared_prior = np.where(
        is_declared,
        _DECLARED_LANGUAGE_WEIGHT,
        (1 - _DECLARED_LANGUAGE_WEIGHT) / num_languages,
    )
    language_totals = np.maximum(declared_totals - row_votes, 0) + _PRIOR_PSEUDOCOUNT
    declared_likelihood = (
        leave_one_out_votes("declared") + _PRIOR_PSEUDOCOUNT * declared_prior
    ) / language_totals
    declared_likelihood[batch["declared"].is_null().to_numpy(zero_copy_only=False)] = 1

    has_words = row_votes.any(axis=1)
    joint = np.where(has_words[:, None], row_votes, 1) * declared_likelihood * prior
    return {
        "language": labels.take(joint.argmax(axis=1)),
        "confidence": pa.array(joint.max(axis=1) / joint.sum(axis=1)),
        "text_language": labels.take(
            np.where(has_words, row_votes.argmax(axis=1), num_languages - 1)
        ),
        "wanted_share": pa.array(joint @ is_wanted / joint.sum(axis=1)),
    }
