"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Its output is
materialized as Parquet in the shared scratch directory and read by the next stage, so losing an
executor recomputes at most part of one stage. All stages but the last preserve the input columns,
including extra ones. Every stage processes texts of any length without truncation, accepts nulls in
any column, and returns empty output for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deckwise.llm.decontamination import to_completion_tasks, drop_leaks
from deckwise.llm.frames import materialize_and_cleanup
from deckwise.llm.language import fit_language_id_model, keep_known_languages
from deckwise.llm.near_duplicates import drop_near_duplicates
from deckwise.llm.packing import pack_documents
from deckwise.llm.personal_data import mask_personal_data
from deckwise.llm.queries import read_table
from deckwise.llm.tokens import Tokenizer
from deckwise.session import build_session
from deckwise.sources.filesystem import require_paths_absent


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language that the corpus has labels for.

    Texts that are null or have no letters are dropped. Duplicate rows are kept or dropped together.
    If no document has a ``lang`` label, there is nothing to train on and all rows are kept.
    """
    return keep_known_languages(docs, fit_language_id_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    One copy of duplicate rows is kept, and null ids sort last. All null and blank texts are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, to_completion_tasks(read_table(spark, sf_dir, "benchmark")))


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII (addresses and numbers), even if obfuscated. Keeps all rows and null texts."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into training sequences.

    Every row is packed, including duplicates. A null or empty text yields only its end token.
    """
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", anonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the sequences; it must not exist")
    args = parser.parse_args()
    spark = build_session()
    require_paths_absent(spark, args.output)
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
