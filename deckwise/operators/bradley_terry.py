"""A distributed Bradley-Terry fit whose iterations shuffle only ratings and partial sums.

Decks are hash-partitioned into *deck blocks* (keyed by ``home``), which store their ratings.
Matchups are 2D-partitioned into the *tiles* of a square grid by the blocks of their two decks, so a
popular deck is spread over a whole row and column. Decks are assigned local indices once per tile
and block. After that, blocks and tiles exchange only packed arrays: one rating out and one partial
sum back for each deck of a tile, regardless of how many matchups it has there.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from deckwise.scale.scratch import iterate_materialized, materialize
from deckwise.scale.workers import ship_package

# Binary columns hold packed NumPy arrays: indices as 32-bit integers, everything else as doubles.
_DECK_RECORD_SCHEMA = "deck STRING, games BIGINT, victories BIGINT"
_TILE_SCHEMA = f"tile INT, ends BINARY, games BINARY, members ARRAY<STRUCT<home INT, {_DECK_RECORD_SCHEMA}>>"
_DECK_BLOCK_SCHEMA = (
    "home INT, victories BINARY, tiles ARRAY<INT>, routes ARRAY<BINARY>, even BINARY, "
    f"decks ARRAY<STRUCT<{_DECK_RECORD_SCHEMA}>>"
)
# Messages between deck blocks and tiles. A row with a null tile holds all of the block's ratings.
_MESSAGE_SCHEMA = "home INT, tile INT, values BINARY"

_MIN_MATCHUPS_PER_TASK = 25_000


def fit_ratings(
    meetings: DataFrame, iterations: int, matchups_per_tile: int
) -> DataFrame:
    """Fit the model and return the ``games``, ``victories`` and ``rating`` of each ``deck``.

    ``meetings`` holds matchups with non-null ``deck_a``, ``deck_b``, ``wins_a`` and ``wins_b``. The
    grid scales with the row count, so that a tile holds at most ``matchups_per_tile`` on average.
    """
    spark = meetings.sparkSession
    ship_package(spark)
    meetings = materialize(meetings.select("deck_a", "deck_b", "wins_a", "wins_b"))
    num_matchups = meetings.count()
    min_grid_size = math.isqrt(2 * spark.sparkContext.defaultParallelism)
    grid_size = max(
        min_grid_size, math.ceil(math.sqrt(num_matchups / matchups_per_tile))
    )
    tasks = min(
        grid_size**2, 1 + num_matchups // min(matchups_per_tile, _MIN_MATCHUPS_PER_TASK)
    )

    def group_by(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(tasks, key).groupBy(key)

    tiled_matchups = meetings.selectExpr(
        "*",
        *(
            f"int(pmod(xxhash64(deck_{side}), {grid_size**2})) AS home_{side}"
            for side in "ab"
        ),
    ).selectExpr(
        "*", f"home_a % {grid_size} * {grid_size} + home_b % {grid_size} AS tile"
    )
    tiles = materialize(
        group_by(tiled_matchups, "tile").applyInArrow(_build_tile, _TILE_SCHEMA)
    )
    members = tiles.selectExpr("tile", "posexplode(members)").select(
        "tile", "pos", "col.*"
    )
    deck_blocks = materialize(
        group_by(members, "home").applyInArrow(_build_deck_block, _DECK_BLOCK_SCHEMA)
    )

    with (
        _cached_groups(tiles.drop("members"), "tile", tasks) as grouped_tiles,
        _cached_groups(
            deck_blocks.drop("even", "decks"), "home", tasks
        ) as grouped_blocks,
    ):

        def run_iteration(ratings: DataFrame) -> DataFrame:
            sent = grouped_blocks.cogroup(group_by(ratings, "home")).applyInArrow(
                _send_ratings_to_tiles, _MESSAGE_SCHEMA
            )
            partial_sums = grouped_tiles.cogroup(group_by(sent, "tile")).applyInArrow(
                _compute_partial_denominators, _MESSAGE_SCHEMA
            )
            return grouped_blocks.cogroup(
                group_by(partial_sums.union(ratings), "home")
            ).applyInArrow(_update_ratings, _MESSAGE_SCHEMA)

        initial_ratings = deck_blocks.selectExpr(
            "home AS home", "int(NULL) AS tile", "even AS values"
        )
        ratings = iterate_materialized(run_iteration, initial_ratings, iterations)
    decks_and_ratings = group_by(deck_blocks.select("home", "decks"), "home").cogroup(
        group_by(ratings, "home")
    )
    return decks_and_ratings.applyInArrow(
        _attach_ratings_to_decks, f"{_DECK_RECORD_SCHEMA}, rating DOUBLE"
    )


@contextmanager
def _cached_groups(stored: DataFrame, key: str, tasks: int) -> Iterator[GroupedData]:
    """Cache ``stored`` and yield it grouped by ``key``, unpersisting it on exit.

    Spark tracks the partitioning and sort order of cached data, so it isn't shuffled again.
    """
    cached = stored.repartition(tasks, key).sortWithinPartitions(key).persist()
    try:
        cached.count()
        yield cached.groupBy(key)
    finally:
        cached.unpersist()


def _build_tile(meetings: pa.Table) -> pa.Table:
    """List a tile's decks in block order and encode both decks of each matchup as local indices."""

    def concat_sides(prefix: str) -> pa.Array:
        return pa.concat_arrays(
            meetings[f"{prefix}_a"].chunks + meetings[f"{prefix}_b"].chunks
        )

    wins = concat_sides("wins").to_numpy()
    games = wins.reshape(2, -1).sum(axis=0, dtype=np.float64)
    decks, deck_indices = _aggregate_deck_records(
        concat_sides("deck"), np.tile(games, 2), wins
    )
    block_ids = np.empty(len(decks), np.int32)
    block_ids[deck_indices] = concat_sides("home").to_numpy()
    order = np.argsort(block_ids, kind="stable")
    return pa.table(
        {
            "tile": meetings["tile"][:1],
            "ends": [np.argsort(order).astype(np.int32)[deck_indices].tobytes()],
            "games": [games.tobytes()],
            "members": _to_single_list_array(
                decks.add_column(0, "home", [block_ids]).take(order)
            ),
        }
    )


def _build_deck_block(members: pa.Table) -> pa.Table:
    """Build a deck block and its routing table.

    Each entry of ``routes`` holds the block-local indices of one tile's decks, in that tile's order.
    """
    members = members.sort_by([("tile", "ascending"), ("pos", "ascending")])
    counts = (members[name].to_numpy() for name in ("games", "victories"))
    decks, deck_indices = _aggregate_deck_records(
        members["deck"].combine_chunks(), *counts
    )
    tiles, starts = np.unique(members["tile"].to_numpy(), return_index=True)
    return pa.table(
        {
            "home": members["home"][:1],
            "victories": [decks["victories"].to_numpy().astype(np.float64).tobytes()],
            "tiles": [tiles],
            "routes": [
                [route.tobytes() for route in np.split(deck_indices, starts[1:])]
            ],
            "even": [np.ones(len(decks)).tobytes()],
            "decks": _to_single_list_array(decks),
        }
    )


def _aggregate_deck_records(
    decks: pa.Array, games: np.ndarray, wins: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return total games and wins per distinct deck, and each input deck's index in that table."""
    encoded = decks.dictionary_encode()
    deck_indices = encoded.indices.to_numpy()
    totals = (
        np.bincount(deck_indices, counts).astype(np.int64) for counts in (games, wins)
    )
    return (
        pa.table([encoded.dictionary, *totals], ["deck", "games", "victories"]),
        deck_indices,
    )


def _to_single_list_array(table: pa.Table) -> pa.Array:
    return pa.ListArray.from_arrays(
        [0, len(table)], table.to_struct_array().combine_chunks()
    )


def _unpack_array(
    packed: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _send_ratings_to_tiles(home: pa.Table, state: pa.Table) -> pa.Table:
    """Emit one message per tile with the ratings it needs from this deck block."""
    ratings = _unpack_array(state["values"])
    tiles = home["tiles"][0].values
    payloads = [
        ratings[np.frombuffer(route, np.int32)].tobytes()
        for route in home["routes"][0].as_py()
    ]
    return pa.table(
        {
            "home": pa.repeat(home["home"][0], len(tiles)),
            "tile": tiles,
            "values": payloads,
        }
    )


def _compute_partial_denominators(tile: pa.Table, sent: pa.Table) -> pa.Table:
    """For each deck, sum 1 / (rating + opponent's rating) over its games in this tile."""
    sent = sent.sort_by("home")
    ratings = _unpack_array(sent["values"])
    deck_indices = _unpack_array(tile["ends"], np.int32)
    weights = _unpack_array(tile["games"]) / ratings[deck_indices].reshape(2, -1).sum(
        axis=0
    )
    sums = np.bincount(deck_indices, np.tile(weights, 2))
    end_offsets = (
        np.cumsum([values.as_buffer().size for values in sent["values"]])
        // sums.itemsize
    )
    payloads = [chunk.tobytes() for chunk in np.split(sums, end_offsets[:-1])]
    return pa.table({"home": sent["home"], "tile": sent["tile"], "values": payloads})


def _update_ratings(home: pa.Table, received: pa.Table) -> pa.Table:
    """Compute a deck block's next ratings from its tiles' partial sums and its current ratings."""
    values = received.sort_by("tile", null_placement="at_end")["values"]
    sums = np.bincount(
        _unpack_array(home["routes"][0].values, np.int32), _unpack_array(values[:-1])
    )
    ratings = (_unpack_array(home["victories"]) + 1) / (
        2 / (_unpack_array(values[-1:]) + 1) + sums
    )
    null_tile = pa.nulls(1, pa.int32())
    return pa.table(
        {"home": home["home"], "tile": null_tile, "values": [ratings.tobytes()]}
    )


def _attach_ratings_to_decks(home: pa.Table, state: pa.Table) -> pa.Table:
    decks = pa.Table.from_struct_array(home["decks"][0].values)
    return decks.append_column("rating", [_unpack_array(state["values"])])
