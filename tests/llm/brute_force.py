"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter
from itertools import combinations

import duckdb

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def run_sql(data_dir: str, table: str, query: str) -> list[tuple]:
    """Run a DuckDB query on one table of a corpus directory and return its rows."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.execute(query).fetchall()


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def find_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Group near-duplicates by all-pairs Jaccard similarity.

    Returns ``(id, shingle count, smallest id in group, is kept, group size)`` for each row.
    """
    shingles = [shingle_set(row[1]) for row in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            old_label, new_label = labels[b], labels[a]
            labels = [new_label if label == old_label else label for label in labels]
    result = []
    for label in set(labels):
        members = [i for i in range(len(rows)) if labels[i] == label]
        canonical = min(members, key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
        result += [
            (
                rows[i][0],
                len(shingles[i]),
                rows[canonical][0],
                i == canonical,
                len(members),
            )
            for i in members
        ]
    return result


def top_inner_products(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    result = []
    for query_id in query_ids:
        scores = {
            other_id: sum(
                x * y for x, y in zip(vectors[query_id], vector, strict=False)
            )
            for other_id, vector in vectors.items()
            if other_id != query_id
        }
        top_ids = sorted(scores, key=lambda other_id: (-scores[other_id], other_id))[:k]
        result += [
            (query_id, rank, other_id, scores[other_id])
            for rank, other_id in enumerate(top_ids, 1)
        ]
    return result


def find_plain_identifiers(text: str) -> set[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each unobfuscated PII match of the reference patterns."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value: str) -> bool:
        luhn_terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            12 <= len(luhn_terms) <= 19
            and sum(extract_digits(str(luhn_terms))) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return {
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }


class TrigramCounts:
    """Unigram, bigram and trigram counts, along with the counts of their contexts."""

    def __init__(self, texts: list[str | None]):
        trigrams = [trigram for text in texts for trigram in self.events(text)]
        self.grams = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.contexts = Counter(
            trigram[start:-1] for trigram in trigrams for start in range(3)
        )
        self.vocabulary = len({trigram[-1] for trigram in trigrams})

    @staticmethod
    def events(text: str | None) -> list[tuple[str, str, str]]:
        tokens = [" start", " start", *split_words(text), " end"]
        return list(zip(tokens, tokens[1:], tokens[2:], strict=False))

    def estimates(
        self, trigram: tuple[str, str, str]
    ) -> tuple[tuple[int, int], list[float]]:
        """Return the trigram's bucket and its probability at each order whose context was seen."""
        ngrams = [
            trigram[start:] for start in (2, 1, 0) if self.contexts[trigram[start:-1]]
        ]
        count_bin = (
            self.contexts[ngrams[-1][:-1]].bit_length() if len(ngrams) > 1 else 0
        )
        return (len(ngrams), count_bin), [
            self.grams[ngram] / self.contexts[ngram[:-1]] for ngram in ngrams
        ]

    def add_one(self, text: str | None) -> tuple[int, int, int, float]:
        """Return the total, in-vocabulary and training token counts and the add-one log probability."""
        counts = [self.grams[trigram[2:]] for trigram in self.events(text)]
        total = self.contexts[()]
        log_prob = sum(
            math.log10((count + 1) / (total + self.vocabulary + 1)) for count in counts
        )
        return len(counts), sum(count > 0 for count in counts), total, log_prob
