"""Corpus operators with their production settings, each a function of ``(spark, data_dir)``.

A corpus directory contains the tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and
``labels``, each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from deckwise.llm.decontamination import to_completion_tasks, flag_leaks
from deckwise.llm.language import (
    extract_document_signals,
    fit_language_id_model,
    identify_languages,
    extract_page_signals,
)
from deckwise.llm.language_model import score_texts
from deckwise.llm.near_duplicates import find_near_duplicate_groups
from deckwise.llm.packing import pack_documents
from deckwise.llm.personal_data import PII_TYPES, find_personal_data
from deckwise.llm.quality import fit_quality, score_quality
from deckwise.llm.tokens import Tokenizer
from deckwise.llm.toxicity import fit_toxicity, score_toxicity
from deckwise.llm.vector_search import top_inner_products
from deckwise.sources.dataset import table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences that mix sources and separate duplicates."""
    return pack_documents(read_table(spark, data_dir, "documents"), Tokenizer.load())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th embedding, using 10-bit fixed point."""
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter("forall(embedding, x -> abs(x) < double('infinity'))")
        .selectExpr(
            "vec_id", "transform(embedding, x -> floor(1024 * double(x))) AS embedding"
        )
    )
    return top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH fixed AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM fixed q JOIN fixed c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and list the items it quotes."""
    benchmark_items = to_completion_tasks(read_table(spark, data_dir, "benchmark"))
    return flag_leaks(read_table(spark, data_dir, "documents"), benchmark_items)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the positive labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir).filter("quality = 1")
    )
    return _scores_to_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and raw page. Rows have ``doc_id`` or ``page_id``."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_id_model(docs)
    doc_languages = identify_languages(extract_document_signals(docs), model).select(
        "key.doc_id", "*"
    )
    page_languages = identify_languages(
        extract_page_signals(read_table(spark, data_dir, "pages")), model
    )
    return doc_languages.drop("key").unionByName(
        page_languages.withColumnRenamed("key", "page_id"), allowMissingColumns=True
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""

    def serialise_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    doc_spans = find_personal_data(read_table(spark, data_dir, "documents"))
    return doc_spans.selectExpr(
        "*", "filter(spans, s -> NOT s.disguised) AS plain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_TYPES
        ),
        f"sha2({serialise_spans_sql('plain')}, 256) AS base_sha256",
        f"{serialise_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(plain)) AS n_disguised",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _read_training_labels(spark, data_dir))
    return _scores_to_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 6/7 of the corpus."""
    return score_texts(read_table(spark, data_dir, "documents"), trains=~in_fold(7, 2))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "doc_key"
    )


DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM documents
), words AS (
    SELECT doc_id, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w FROM lowered
), placed AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
), grouped AS (
    SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1
)
SELECT doc_id, n AS n_shingles, component_id, doc_id = component_id AS kept,
       count(*) OVER (PARTITION BY component_id) AS group_size
FROM grouped JOIN sizes USING (doc_id)
"""


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", in_fold(5, 0).alias("held_out"), "score", predicted)
