"""Column expressions for cards and card combinations.

A combination of up to eight cards is encoded as one integer, its *code*: the digit 1 followed by
the two-digit card ids in ascending order, so cards 03 and 91 encode to 10391. Codes are cheap to
shuffle and group by, and codes of the same size sort in the same order as their string form.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from deckwise.functions.expressions import with_column_evaluated_once

DECK_SIZE = 8
NUM_CARD_IDS = 100

# Base-100 place value of each card in a full deck's code, most significant first.
_PLACE_VALUES = [NUM_CARD_IDS**position for position in reversed(range(DECK_SIZE))]


def format_card_set(code: str) -> Column:
    """Format a combination as its concatenated card ids in ascending order."""
    return expr(f"substr(CAST({code} AS STRING), 2)")


def card_set_size(code: str) -> Column:
    """Return the number of cards in a combination."""
    return expr(f"CAST(length(CAST({code} AS STRING)) div 2 AS INT)")


def first_cards(code: str, count: int) -> Column:
    """Return the code of the lowest ``count`` cards. Requires at least ``count`` cards."""
    return expr(f"CAST(left(CAST({code} AS STRING), {1 + 2 * count}) AS BIGINT)")


def last_cards(code: str, count: int) -> Column:
    """Return the code of the highest ``count`` cards. Requires at least ``count`` cards."""
    return expr(f"{NUM_CARD_IDS**count} + {code} % {NUM_CARD_IDS**count}")


def format_card(card: str) -> Column:
    """Format a card id as a zero-padded two-digit string."""
    return expr(f"lpad(CAST({card} AS STRING), 2, '0')")


def decode_card_set(code: str) -> Column:
    """Decode a full card set into an ascending array of eight card ids."""
    cards_sql = ", ".join(
        f"CAST({code} div {place} % 100 AS INT)" for place in _PLACE_VALUES
    )
    return expr(f"array({cards_sql})")


def with_card_set_or_null(df: DataFrame, deck_col: str, output_col: str) -> DataFrame:
    """Add the deck's card set code, or null unless it is 16 digits encoding 8 distinct cards."""
    digits_sql = (
        rf"IF({deck_col} RLIKE r'\A[0-9]{{16}}\z', CAST({deck_col} AS BIGINT), NULL)"
    )
    # Spark sorts an array much faster when its elements are non-nullable.
    cards_sql = ", ".join(
        f"coalesce(_digits div {place} % 100, 0)" for place in _PLACE_VALUES
    )
    all_distinct = " AND ".join(
        f"_cards[{i}] < _cards[{i + 1}]" for i in range(DECK_SIZE - 1)
    )
    code_sql = " + ".join(
        f"_cards[{i}] * {place}" for i, place in enumerate(_PLACE_VALUES)
    )
    sorted_cards_df = df.selectExpr("*", f"{digits_sql} AS _digits").selectExpr(
        "* EXCEPT (_digits)", f"sort_array(array({cards_sql})) AS _cards"
    )
    code_or_null = expr(
        f"IF({all_distinct}, {NUM_CARD_IDS**DECK_SIZE} + {code_sql}, NULL)"
    )
    return with_column_evaluated_once(sorted_cards_df, output_col, code_or_null).drop(
        "_cards"
    )


def with_card_set(
    df: DataFrame, deck_col: str = "deck", output_col: str = "card_set"
) -> DataFrame:
    """Add the deck's card set code and drop rows with a malformed deck."""
    return with_card_set_or_null(df, deck_col, output_col).filter(
        f"{output_col} IS NOT NULL"
    )


def explode_cards(df: DataFrame, code: str = "card_set") -> DataFrame:
    """Explode a combination into one row per ``card``, with the other cards' code as ``rest``."""
    places_sql = ", ".join(f"{place}L" for place in _PLACE_VALUES)
    return (
        df.selectExpr("*", f"explode(array({places_sql})) AS _place")
        .filter(f"{code} >= _place * 100")
        .selectExpr(
            "* EXCEPT (_place)",
            f"CAST({code} div _place % 100 AS INT) AS card",
            f"{code} div (_place * 100) * _place + {code} % _place AS rest",
        )
    )


def explode_combinations(
    df: DataFrame, sizes: range, code: str = "card_set"
) -> DataFrame:
    """Explode a full card set into one ``combination`` row per subset with a size in ``sizes``.

    The 16 subsets of each half of the set are computed once, and a pair of them is concatenated
    only if its total size is in ``sizes``.
    """

    def build_subsets_sql(places: list[int]) -> str:
        subsets = ["0L"]
        for place in places:
            subsets += [
                f"({subset} * 100 + {code} div {place} % 100)" for subset in subsets
            ]
        return f"array({', '.join(subsets)})"

    # A subset's index within its half is a bitmask, so its size is the number of set bits.
    bitmasks = [
        16 * low + high
        for low in range(16)
        for high in range(16)
        if low.bit_count() + high.bit_count() in sizes
    ]
    scales = (
        f"array({', '.join(f'{NUM_CARD_IDS**size}L' for size in range(DECK_SIZE + 1))})"
    )
    return (
        df.selectExpr(
            "*",
            f"{build_subsets_sql(_PLACE_VALUES[:4])} _low",
            f"{build_subsets_sql(_PLACE_VALUES[4:])} _high",
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, bitmasks))})) AS _choice")
        .selectExpr(
            "* EXCEPT (_low, _high, _choice)",
            f"""{scales}[bit_count(_choice)] + _high[_choice % 16]
                + {scales}[bit_count(_choice % 16)] * _low[shiftright(_choice, 4)]
                AS combination""",
        )
    )
