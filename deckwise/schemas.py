"""Explicit schemas for all library inputs. Schema inference is never used."""

MATCH_LOG = "seq BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, line STRING"
REJECTED_LINES = "seq BIGINT, file_name STRING, reason STRING, line STRING"

SIDE = "STRUCT<id: STRING, deck: STRUCT<cards: STRING, strength: DOUBLE>, clan_trophies: INT>"
GAMES = (
    f"seq BIGINT, date STRING, player1 {SIDE}, player2 {SIDE}, crown1 INT, crown2 INT"
)
GAME_COLUMNS = ("seq", "date", "player1", "player2", "crown1", "crown2")

GAME_TEXT = "file_name STRING, line STRING"

DECK_RECORDS = (
    "deck STRING, victories BIGINT, games BIGINT, clan_max INT, strength DOUBLE, "
    "player_ids ARRAY<STRING>"
)
DECK_STATS = "deck STRING, victories BIGINT, games BIGINT, players BIGINT, clan_max INT, strength DOUBLE"
STATISTICS = ("victories", "games", "players", "clan_max", "strength")

CARD_CATALOG = "card STRING, card_name STRING, kind STRING, rarity STRING, cost INT"
