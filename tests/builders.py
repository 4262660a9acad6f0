"""Test data builders. All players, decks and malformed lines are synthetic."""

import datetime
import json
import random
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckwise import schemas

NOON_TIMESTAMP = "2025-01-01T12:00:00Z"
EDGE_CASE_PLAYERS = [
    "",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "森🃏",
    "～",
    'q, "x" \\',
    "z" * 300,
]
EDGE_CASE_DECKS = [
    "",
    "0102",
    " 0102030405060708",
    "0101020304050607",
    "01020304050607xX",
    "01" * 40,
]
EDGE_CASE_DATES = [
    "",
    "unknown",
    "2024-02-30T10:00:00Z",
    "1970-01-01T00:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "0001-01-03T00:00:00+00:00",
    "9999-12-31T23:59:59Z",
]


class Game(NamedTuple):
    """A flattened game record, in the column order of ``flatten_games``."""

    seq: int
    date: str = NOON_TIMESTAMP
    player1: str = "a"
    cards1: str = "X"
    strength1: float = 13.0
    clan1: int = 100
    crown1: int = 3
    player2: str = "b"
    cards2: str = "Y"
    strength2: float = 12.0
    clan2: int = 900
    crown2: int = 1

    def swapped(self, seq: int) -> "Game":
        return Game(seq, self.date, *self[7:], *self[2:7])

    def nested(self) -> tuple:
        side1 = (self.player1, (self.cards1, self.strength1), self.clan1)
        side2 = (self.player2, (self.cards2, self.strength2), self.clan2)
        return self.seq, self.date, side1, side2, self.crown1, self.crown2

    def report(self, omit_keys: Iterable[str] = (), **overrides) -> str:
        side_keys = ["player", "cards", "deck", "clanTr", "crown"]
        keys = ["date", *side_keys, *(f"{key}2" for key in side_keys)]
        values = dict(zip(keys, self[1:], strict=True)) | overrides
        return json.dumps(
            {key: value for key, value in values.items() if key not in omit_keys}
        )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, so that its data is held in the JVM."""
    struct_type = StructType.fromDDL(schema)
    records = pa.array(
        [tuple(row) for row in rows], pa.struct(to_arrow_schema(struct_type))
    )
    return spark.createDataFrame(pa.Table.from_struct_array(records), struct_type)


def make_games_df(spark: SparkSession, games: Iterable[Game]) -> DataFrame:
    return make_df(spark, (game.nested() for game in games), schemas.GAMES)


def make_log_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    entries = [(seq, "log.jsonl", None, line) for seq, line in enumerate(lines)]
    return make_df(spark, entries, schemas.MATCH_LOG)


def make_deck(cards: Iterable[int]) -> str:
    return "".join(f"{card:02d}" for card in cards)


def make_edge_case_games(count: int, seed: int = 0) -> list[Game]:
    """Generate skewed games around a year boundary.

    One date, one player and one deck each account for about a third of the values.
    """
    rng = random.Random(seed)
    decks = [
        make_deck(rng.sample([*range(10), 97, 99], 8)) for _ in range(30)
    ] + EDGE_CASE_DECKS
    decks.append(decks[0][2:] + decks[0][:2])
    players = EDGE_CASE_PLAYERS + [f"p{i}" for i in range(30)]

    def skewed_choice(hot_value, choices):
        return hot_value if rng.random() < 1 / 3 else rng.choice(choices)

    def random_date() -> str:
        timestamp = datetime.datetime(2024, 12, 29, 22) + datetime.timedelta(
            days=rng.choice([0, 1, 2, 3, 7, 9, 25]),
            minutes=15 * rng.randrange(16),
            seconds=rng.choice([0, 0, 0, 10, 11]),
        )
        suffix = rng.choice(["Z", "Z", "Z", "+00:00", "-02:00", ".000001Z"])
        return (
            timestamp.isoformat() + suffix
            if rng.random() < 0.9
            else rng.choice(EDGE_CASE_DATES)
        )

    def random_side() -> tuple:
        clan = rng.choice([-1, 0, 999, 1000, 2**31 - 1, rng.randrange(3000)])
        strength = rng.randrange(-1, 120) / 8
        crowns = rng.randrange(-1, 4)
        rare_decks = [make_deck(rng.sample(range(17), 8))] * 6
        return (
            skewed_choice("bot", players),
            skewed_choice(decks[0], decks + rare_decks),
            strength,
            clan,
            crowns,
        )

    games = []
    for seq in range(-30, 3 * count - 30, 3):
        if games and rng.random() < 0.2:
            original = skewed_choice(games[0], games)
            games.append(
                rng.choice([original._replace(seq=seq), original.swapped(seq)])
            )
        else:
            games.append(
                Game(
                    seq,
                    skewed_choice(NOON_TIMESTAMP, [random_date()]),
                    *random_side(),
                    *random_side(),
                )
            )
    return games


def make_edge_case_log(count: int, seed: int = 1) -> list[tuple]:
    """Generate log rows for edge-case games, about a fifth of them deliberately corrupted."""
    rng = random.Random(seed)
    entries = []
    for game in make_edge_case_games(count, seed):
        corrupted_lines = [
            *(
                "",
                " ",
                "null",
                "[1]",
                '"busy"',
                game.report()[:40],
                game.report() + " x",
            ),
            *(game.report([key]) for key in ("date", "deck2", "clanTr", "crown")),
            game.report(player=17),
            game.report(clanTr2=900.0),
            game.report(clanTr=None),
            game.report(clanTr=2**32 + 1, referee={"date": 1}, ranked=True, tags=[1]),
        ]
        line = rng.choice(corrupted_lines) if rng.random() < 0.2 else game.report()
        delay = datetime.timedelta(
            minutes=30 * rng.randrange(8), seconds=rng.randrange(2)
        )
        base_time = rng.choice(
            [datetime.datetime(2025, 1, 2, 11), datetime.datetime(2025, 3, 9, 1)]
        )
        received_at = None if rng.random() < 0.05 else base_time + delay
        entries.append(
            (game.seq, rng.choice(["b.jsonl", "a b+%é.jsonl"]), received_at, line)
        )
    return entries


def write_edge_case_dataset(spark: SparkSession, output_dir: str) -> None:
    rng = random.Random(2)
    games = make_edge_case_games(900)
    records = []
    for deck in sorted(
        {game.cards1 for game in games[:40]} | {*EDGE_CASE_PLAYERS, "[\t]"}
    ):
        num_games = rng.choice([1, 9, 10, 10, 20])
        strength = rng.choice([0.0, -0.25, 5e-4, 1 / 3, 12345678.0, 2e23])
        players = ["bot", *rng.sample(EDGE_CASE_PLAYERS, rng.randrange(4))]
        records.append(
            (
                deck,
                rng.randint(0, num_games),
                num_games,
                len(players),
                strength,
                players,
            )
        )
    card_types = ["spell", "Spell", "troop", None]
    catalog = [
        (f"{card:02d}", f"Card {card}", rng.choice(card_types), None, cost)
        for card, cost in [
            *zip(range(9), range(1, 10), strict=True),
            (9, None),
            (97, 2),
        ]
    ] + [("1", "Not a two-digit card", "spell", None, 1)]
    tables = {
        "stored_games": make_games_df(spark, games),
        "league_games": make_games_df(spark, games),
        "match_log": make_df(spark, make_edge_case_log(600), schemas.MATCH_LOG),
        "game_text": make_df(spark, [("export.txt", "cut off")], schemas.GAME_TEXT),
        "past_decks": make_df(spark, records, schemas.DECK_RECORDS),
        "card_catalog": make_df(spark, catalog, schemas.CARD_CATALOG),
    }
    for name, df in tables.items():
        df.repartition(2).write.parquet(f"{output_dir}/{name}.parquet")
