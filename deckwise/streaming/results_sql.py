"""DuckDB reference queries for each streaming job's expected output over a full input table."""

from deckwise.plans import common_sql as sql

KEPT_GAMES_SQL = f"SELECT seq, {sql.GAME_VALUE_COLUMNS} FROM {sql.DEDUPLICATED_LINES}"

HOURLY_STATUS_SQL = f"""
SELECT *, lines / sum(lines) OVER (PARTITION BY hour) AS share
FROM (SELECT date_trunc('hour', received_at) AS hour, status, count(*) AS lines
      FROM {sql.CLASSIFIED_LINES} GROUP BY ALL)"""

REPORT_PAIRS_SQL = f"""
WITH reports AS (SELECT * FROM {sql.VALID_LINES} WHERE player1 <> player2)
SELECT a.seq AS first_seq, b.seq AS second_seq, a.date,
       a.crown1 = b.crown2 AND a.crown2 = b.crown1 AS agrees
FROM reports a JOIN reports b
  ON a.date = b.date AND a.player1 = b.player2 AND a.player2 = b.player1 AND a.seq < b.seq
WHERE abs(epoch_us(a.received_at) - epoch_us(b.received_at)) <= 3600000000"""

DECK_STATS_SQL = f"SELECT * FROM {sql.DECK_STATS}"

WEEKLY_BOARDS_SQL = f"""
WITH weekly AS (SELECT week, deck, {sql.WIN_COUNT_AGGS} FROM {sql.DATED_SIDES} GROUP BY ALL)
SELECT * FROM {sql.leaderboard_sql("weekly", "victories / games", per="week")}"""

CARD_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 6 HOURS, instant) - to_hours(6 * back) AS window_start, card,
       count(*) AS games, {sql.VICTORIES_AGG}
FROM {sql.CARD_USES}, range(4) steps(back) WHERE instant IS NOT NULL GROUP BY ALL"""

SESSIONS_SQL = f"""
SELECT player, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS games,
       {sql.VICTORIES_AGG}, count(DISTINCT deck) AS decks
FROM (SELECT *, count(*) FILTER (instant > previous + INTERVAL 30 MINUTES)
                OVER (PARTITION BY player ORDER BY instant, seq) AS pauses
      FROM (SELECT *, lag(instant) OVER (PARTITION BY player ORDER BY instant, seq) AS previous
            FROM {sql.TIMELINES}))
GROUP BY player, pauses"""
