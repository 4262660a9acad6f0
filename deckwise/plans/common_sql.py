"""DuckDB subqueries shared by the ``*_SQL`` reference queries.

They favour a direct implementation of each rule over performance, and share no code with the Spark
implementation.
"""

GAME_VALUE_COLUMNS = "date, player1, cards1, strength1, clan1, crown1, player2, cards2, strength2, clan2, crown2"

INSTANT = r"""
CASE WHEN regexp_full_match(date,
              '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
     THEN make_timestamp(epoch_us(try_cast(date AS TIMESTAMPTZ))) END"""

GAMES = """(
SELECT seq, date,
       g.player1.id AS player1, g.player1.deck.cards AS cards1,
       g.player1.deck.strength AS strength1, g.player1.clan_trophies AS clan1, crown1,
       g.player2.id AS player2, g.player2.deck.cards AS cards2,
       g.player2.deck.strength AS strength2, g.player2.clan_trophies AS clan2, crown2
FROM stored_games g)"""


def sides_sql(games: str) -> str:
    """Build a subquery with one row per side of flattened ``games``, plus day, week and month."""
    return f"""(
SELECT *, instant::DATE AS day, date_trunc('week', instant)::DATE AS week,
       date_trunc('month', instant)::DATE AS month
FROM (
    SELECT seq, 1 AS side, date, {INSTANT} AS instant, cards1 AS deck, player1 AS player,
           clan1 AS clan, crown1 > crown2 AS won, crown1 = crown2 AS drawn,
           strength1 AS own_strength, strength1 - strength2 AS gap,
           player2 AS opponent, cards2 AS opposing_deck
    FROM {games}
    UNION ALL
    SELECT seq, 2, date, {INSTANT}, cards2, player2, clan2, crown1 <= crown2, crown1 = crown2,
           strength2, strength2 - strength1, player1, cards1
    FROM {games}))"""


def deck_cards_sql(deck: str) -> str:
    """Build an expression for the sorted distinct cards of a 16-digit deck (eight if it is valid)."""
    return f"""CASE WHEN regexp_full_match({deck}, '[0-9]{{16}}')
                    THEN list_sort(list_distinct(regexp_extract_all({deck}, '..'))) END"""


SIDES = sides_sql(GAMES)
DATED_SIDES = f"(SELECT * FROM {SIDES} WHERE instant IS NOT NULL)"
TIMELINES = f"(SELECT * FROM {DATED_SIDES} WHERE player <> opponent)"
CARD_SIDES = f"""(
SELECT *, array_to_string(cards, '') AS card_set
FROM (SELECT *, {deck_cards_sql("deck")} AS cards FROM {SIDES}) WHERE len(cards) = 8)"""
CARD_USES = f"(SELECT *, unnest(cards) AS card FROM {CARD_SIDES})"

VICTORIES_AGG = "count(*) FILTER (won) AS victories"
WIN_COUNT_AGGS = f"{VICTORIES_AGG}, count(*) AS games"
STATS_AGGS = f"""{WIN_COUNT_AGGS}, count(DISTINCT player) AS players,
greatest(0, max(clan) FILTER (won)) AS clan_max,
coalesce(sum(gap) FILTER (won), 0) / count(*) AS strength"""

DECK_STATS = f"(SELECT deck, {STATS_AGGS} FROM {SIDES} GROUP BY deck)"
PERIOD_STATS = f"""(
SELECT 'week' AS grain, week AS period_start, deck, {STATS_AGGS} FROM {DATED_SIDES} GROUP BY week, deck
UNION ALL SELECT 'month', month, deck, {STATS_AGGS} FROM {DATED_SIDES} GROUP BY month, deck
UNION ALL SELECT 'all', NULL, * FROM {DECK_STATS})"""
PAST_STATS = """(
SELECT deck, victories, games, len(player_ids) AS players, clan_max, strength FROM past_decks)"""


def leaderboard_sql(
    stats: str, score: str, per: str = "", k: int = 100, min_games: int = 10
) -> str:
    """Build a subquery that ranks the top ``k`` decks by ``score``, overall or per group."""
    group_columns, other_columns = (
        (f"{per},", f"* EXCLUDE ({per})") if per else ("", "*")
    )
    partition_clause = f"PARTITION BY {per}" if per else ""
    return f"""(
SELECT {group_columns} (row_number() OVER ({partition_clause} ORDER BY {score} DESC, deck DESC))::INT AS rank,
       {other_columns}
FROM {stats} WHERE games >= {min_games} QUALIFY rank <= {k})"""


def format_double_sql(value: str) -> str:
    """Build an expression that formats a double in its shortest round-trip form.

    Non-zero magnitudes below 1e-3 or at least 1e7 use scientific notation.
    """
    shortest_scientific = f"""list_filter(
        list_transform(range(1, 17), lambda places: printf('%.' || places || 'e', {value})),
        lambda form: form::DOUBLE = {value})[1]"""
    return rf"""CASE WHEN {value} = 0 OR (abs({value}) >= 1e-3 AND abs({value}) < 1e7)
                     THEN {value}::VARCHAR
                     ELSE regexp_replace({shortest_scientific}, 'e\+?(-?)0*', 'E\1') END"""


STATS_JSON = f"""'{{"deck":' || to_json(deck) || ',"victories":' || victories
|| ',"games":' || games || ',"players":' || players || ',"clanMax":' || clan_max
|| ',"strength":' || {format_double_sql("strength")} || '}}'"""


def _type_check_sql(keys: str, allowed_types: str) -> str:
    actual_types = ", ".join(
        f"coalesce(json_type(report, '$.{key}'), 'NULL')" for key in keys.split()
    )
    return f"list_has_all({allowed_types.split()}, [{actual_types}])"


def _wrapped_int32_sql(key: str) -> str:
    value = f"coalesce(try_cast(report->>'{key}' AS HUGEINT), 0)"
    return f"((({value} + 2147483648) & 4294967295) - 2147483648)::INT"


def classified_lines_sql(clan_types: str = "BIGINT UBIGINT") -> str:
    """Build a subquery with each log line's validation status and, if ``ok``, its flattened game."""
    string_keys = "date player player2 cards cards2"
    return f"""(
SELECT *,
       CASE WHEN coalesce(json_type(report), 'NULL') = 'NULL' THEN 'date-error'
            WHEN json_type(report) <> 'OBJECT' THEN 'non-object'
            WHEN NOT {_type_check_sql(string_keys, "VARCHAR NULL")} THEN 'date-error'
            WHEN NOT {_type_check_sql("deck deck2", "BIGINT UBIGINT DOUBLE")} THEN 'double-error'
            WHEN NOT {_type_check_sql("clanTr clanTr2", clan_types)} THEN 'Player-error'
            WHEN NOT {_type_check_sql("crown crown2", "BIGINT UBIGINT")} THEN 'crown-error'
            WHEN NOT {_type_check_sql(string_keys, "VARCHAR")} THEN 'missing-string'
            ELSE 'ok' END AS status,
       report->>'date' AS date, report->>'player' AS player1, report->>'player2' AS player2,
       report->>'cards' AS cards1, report->>'cards2' AS cards2,
       try_cast(report->>'deck' AS DOUBLE) AS strength1,
       try_cast(report->>'deck2' AS DOUBLE) AS strength2,
       {_wrapped_int32_sql("clanTr")} AS clan1, {_wrapped_int32_sql("clanTr2")} AS clan2,
       {_wrapped_int32_sql("crown")} AS crown1, {_wrapped_int32_sql("crown2")} AS crown2
FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS report FROM match_log))"""


CLASSIFIED_LINES = classified_lines_sql()
VALID_LINES = f"(SELECT * FROM {CLASSIFIED_LINES} WHERE status = 'ok')"


def deduplicate_games_sql(games: str, order_by: str = "seq") -> str:
    """Build a recursive subquery that deduplicates flattened ``games`` in order within each date.

    A game is dropped if either player already appears in a retained game with the same date.
    """
    return f"""(
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY {order_by}) AS step FROM {games}),
walk(date, step, seated, kept) AS (
    SELECT DISTINCT date, 0::BIGINT, []::VARCHAR[], false FROM numbered
    UNION ALL
    SELECT g.date, g.step,
           CASE WHEN list_has_any(seated, [player1, player2]) THEN seated
                ELSE seated || [player1, player2] END,
           NOT list_has_any(seated, [player1, player2])
    FROM walk JOIN numbered g ON g.date = walk.date AND g.step = walk.step + 1)
SELECT numbered.* EXCLUDE (step) FROM numbered JOIN walk USING (date, step) WHERE kept)"""


DEDUPLICATED_LINES = deduplicate_games_sql(VALID_LINES)
