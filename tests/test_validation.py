"""Tests for strict parsing of report lines. All malformed lines here are synthetic."""

import random
from deckwise.operators.sides import flatten_games
from deckwise.operators.validation import (
    select_accepted_games,
    classify_lines,
    select_rejected_lines,
)
from tests.brute_force import parse_report
from tests.builders import Game, make_log_df
from tests.comparing import assert_rows_equal, collect_sorted_rows

GAME = Game(0)
LINE = GAME.report()


def with_text(text: str) -> str:
    """Return the valid report line with a comma and `text` inserted before its closing brace."""
    return f"{LINE[:-1]}, {text}}}"


LINES_BY_STATUS = {
    "ok": [
        LINE,
        f" \t{LINE} ",
        GAME.report(extra=[1], end={"a": 1}),
        GAME.report(deck=13),
        GAME.report(date="junk", cards="", crown=-1),
        GAME.report(replay="x" * 200_000),
        GAME.report(replay='x"' * 100_000),
        GAME.report(**{f"key{i}": i for i in range(20_000)}),
        with_text('"deck": 1.3E1'),
        with_text('"deck": "x", "deck": 2'),
        with_text('"referee": {"a": 1, "a": 2}'),
        LINE.replace('"date"', r'"\u0064ate"'),
    ],
    "date-error": [
        *(
            "",
            " ",
            "null",
            " null ",
            "{",
            '{"date":',
            "no answer",
            "1 2",
            "[1] x",
            "1, 2",
        ),
        *(
            LINE + suffix
            for suffix in (" x", ",", "]", "}", LINE, f",{LINE}", ',{"end":1}]')
        ),
        LINE.replace('"', "'"),
        with_text('"deck": NaN'),
        with_text('"crown": 01'),
        with_text(""),
        GAME.report(player=17),
        GAME.report(["deck"], cards2=["X"]),
        GAME.report(date=True),
    ],
    "non-object": [
        "[1,2]",
        "[]",
        f"[{LINE}]",
        '"busy"',
        '""',
        "17",
        "false",
        '[{"a":1,"a":2}]',
    ],
    "double-error": [
        "{}",
        GAME.report(deck="13.0"),
        GAME.report(["deck2"]),
        GAME.report(["deck", "crown"]),
        GAME.report(["deck"], Deck=13, referee={"deck": 13}),
        with_text('"deck": "x"'),
        with_text('"deck": null'),
        with_text('"deck": [{"a": 1, "a": 2}]'),
    ],
    "Player-error": [
        GAME.report(["clanTr"]),
        GAME.report(clanTr2=900.0),
        GAME.report(clanTr2="900"),
        with_text('"clanTr": 1e2'),
    ],
    "crown-error": [GAME.report(crown=None), GAME.report(["cards", "crown2"])],
    "missing-string": [GAME.report(["cards"]), GAME.report(player2=None)],
}


def test_status_reflects_first_failed_validation_check(spark):
    cases = [
        (line, status) for status, lines in LINES_BY_STATUS.items() for line in lines
    ]
    status_by_seq = dict(
        collect_sorted_rows(
            classify_lines(make_log_df(spark, dict(cases))).select("seq", "status")
        )
    )
    assert [(line, status_by_seq[seq]) for seq, (line, _) in enumerate(cases)] == cases


def test_fuzzed_lines_match_python_reference_parser(spark):
    rng = random.Random(0)
    fragments = [
        *'{}[]",: \t\n\\-+.eE01sé$',
        "",
        "null",
        "true",
        '"deck":7,',
        '"crown":"1",',
        r"\"",
    ]
    lines = []
    for _ in range(20_000):
        line = rng.choice(
            [LINE, LINE.replace(" ", ""), GAME.report(mode="x", seconds=1.5)]
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(fragments)
                + line[offset + rng.randrange(3) :]
            )
        lines.append(line)
    expected = [parse_report(seq, line) for seq, line in enumerate(lines)]
    classified_df = classify_lines(make_log_df(spark, lines))
    assert_rows_equal(
        select_rejected_lines(classified_df).drop("line"),
        [
            (seq, reason)
            for seq, reason in enumerate(expected)
            if isinstance(reason, str)
        ],
    )
    assert_rows_equal(
        flatten_games(select_accepted_games(classified_df)),
        [game for game in expected if isinstance(game, Game)],
    )


def test_strings_are_unescaped_and_integers_wrap_on_overflow(spark):
    line = GAME.report(
        player='é "q"\\🃏', deck=13, clanTr=2**32 + 1, crown=2**31, crown2=-(2**63)
    )
    assert_rows_equal(
        flatten_games(
            select_accepted_games(classify_lines(make_log_df(spark, [line])))
        ),
        [GAME._replace(player1='é "q"\\🃏', clan1=1, crown1=-(2**31), crown2=0)],
    )


def test_deck_strength_is_parsed_to_nearest_double(spark):
    literals = [
        "0.1",
        "1.3E1",
        "-2e-5",
        "12.375000",
        "9007199254740993",
        "1e999",
        "0." + "3" * 50,
    ]
    log_df = make_log_df(
        spark, [with_text(f'"deck": {literal}') for literal in literals]
    )
    strengths_df = select_accepted_games(classify_lines(log_df)).select(
        "seq", "player1.deck.strength"
    )
    assert collect_sorted_rows(strengths_df) == list(enumerate(map(float, literals)))


def test_default_clan_fills_only_missing_or_null_trophies(spark):
    lines = [
        LINE,
        GAME.report(["clanTr"]),
        GAME.report(clanTr2=None),
        GAME.report(clanTr=1.0),
    ]
    games_df = select_accepted_games(
        classify_lines(make_log_df(spark, lines), default_clan=0), "defaulted"
    )
    assert_rows_equal(
        flatten_games(games_df).select("seq", "clan1", "clan2", "defaulted"),
        [(0, 100, 900, False), (1, 0, 900, True), (2, 100, 0, True)],
    )


def test_oversized_key_is_ignored_with_and_without_full_parser(spark):
    long_key = "k" * 60_000
    valid_fragments = [
        f'"{long_key}": 1',
        f'"{long_key}" : [1], "x": {{"\\"{long_key}": "{long_key}"}}',
    ]
    invalid_fragments = [f'"{long_key}\\q": 1', f'"x": ["{long_key}": 1]']
    status_df = classify_lines(
        make_log_df(spark, map(with_text, valid_fragments + invalid_fragments))
    ).select("seq", "status")
    assert collect_sorted_rows(status_df) == list(
        enumerate(["ok", "ok", "date-error", "date-error"])
    )


def test_rejected_lines_preserve_raw_text(spark):
    classified_df = classify_lines(make_log_df(spark, ["", LINE, " [1] "]))
    assert_rows_equal(
        select_rejected_lines(classified_df),
        [(0, "date-error", ""), (2, "non-object", " [1] ")],
    )
