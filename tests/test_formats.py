"""Test text serialisation and parsing. The malformed lines are synthetic."""

import random
from deckwise.operators.text_import import parse_game_lines
from deckwise.schemas import DECK_STATS, GAME_COLUMNS
from deckwise.sources.serving import to_cells
from tests.builders import make_df
from tests.comparing import assert_rows_equal

LINE = (
    "date: 2025-01-01T12:00:00Z, player: a, deck: { cards: X, strength: 13.0 }, clanTr: 100, "
    "player: b, deck: { cards: Y, strength: 12.0 }, clanTr: 900, crown: 3, crown2: 1"
)


def test_row_key_padding_widens_for_large_leaderboards(spark):
    ranked_rows = [(rank, "C", 16, 20, 3, 400, -0.25) for rank in (2, 1000)]
    cells_df = to_cells(make_df(spark, ranked_rows, f"rank INT, {DECK_STATS}"), k=1000)
    assert_rows_equal(
        cells_df.filter("qualifier = 'id'"),
        [("0002", "deck", "id", "C"), ("1000", "deck", "id", "C")],
    )


def test_flags_malformed_lines(spark):
    malformed_lines = [
        *(
            "",
            LINE[1:],
            LINE[:-1],
            f" {LINE}",
            f"{LINE} ",
            LINE + LINE,
            LINE[:70] + LINE,
        ),
        LINE.replace("13.0", "13"),
        LINE.replace("13.0", "NaN"),
        LINE.replace("900", "2147483648"),
        LINE.replace("900", "+900"),
        LINE.replace("900", "٩"),
        LINE.replace("cards: X", "cards: X, strength: high"),
    ]
    parsed_df = parse_game_lines(
        make_df(spark, zip([LINE, *malformed_lines]), "line STRING")
    )
    assert_rows_equal(parsed_df.filter("damaged").select("line"), zip(malformed_lines))
