"""Data builders for the corpus tests. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "en": ["th", "ing", "ed", "wh", "ly", "sh", "ea", "ould", "ight", "ow"],
    "de": ["sch", "ung", "keit", "ei", "zu", "ä", "pf", "ver", "lich", "ß"],
    "fr": ["eau", "é", "oi", "que", "eux", "ç", "ment", "ai", "ou", "è"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "row",
    "node",
    "component",
    "kept",
    "doc_key",
    "key",
    "label",
    "weight",
    "size",
    "lot",
    "shard",
    "block",
    "start",
    "length",
    "tokens",
    "spans",
    "host",
    "declared",
    "votes",
    "item_id",
    "trains",
    "held_out",
    "rank",
    "tree",
    "position",
    "branch",
)


def generate_prose(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate sentences of random pseudo-words."""
    syllables, words = SYLLABLES[language], []
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [17, 1, 2])[0])
    return " ".join(words)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def make_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [
        (doc_id, text, "en", f"source {doc_id % 7}", len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, blank and very long texts, and duplicate rows and ids."""
    rng = random.Random(5)
    text_a, text_b, text_c = (generate_prose(rng, 60) for _ in range(3))
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "ONE",
        "森 🃏 é É\x00",
        "z" * 150_000,
        text_a,
    ]
    return [
        *make_document_rows([*texts, generate_prose(rng, 30_000)], first_id=-20),
        *[(-5, text_b, "en", "source 1", len(text_b))] * 3,
        (-5, text_c, "en", "source 1", len(text_c)),
        (None, text_a, None, None, None),
        (None, generate_prose(rng, 40), None, None, None),
        *[(None, None, None, None, None)] * 2,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with the operators' internal ones."""
    return with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
