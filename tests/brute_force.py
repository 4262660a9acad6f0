"""Row-by-row reference implementations in plain Python."""

import json
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

from tests.builders import Game


def parse_report(seq: int, line: str) -> Game | str:
    """Parse a log line into a game, or return the rejection reason."""
    try:
        report = json.loads(line, parse_constant=int)
    except ValueError:
        return "date-error"
    if not isinstance(report, dict):
        return "date-error" if report is None else "non-object"
    string_keys = "date player player2 cards cards2"
    for reason, keys, allowed_types in [
        ("date-error", string_keys, (str, type(None))),
        ("double-error", "deck deck2", (int, float)),
        ("Player-error", "clanTr clanTr2", (int,)),
        ("crown-error", "crown crown2", (int,)),
        ("missing-string", string_keys, (str,)),
    ]:
        if any(type(report.get(key)) not in allowed_types for key in keys.split()):
            return reason
    values = []
    for suffix in ("", "2"):
        values += [
            report[f"player{suffix}"],
            report[f"cards{suffix}"],
            float(report[f"deck{suffix}"]),
        ]
        values += [
            (report[key + suffix] + 2**31) % 2**32 - 2**31
            for key in ("clanTr", "crown")
        ]
    return Game(seq, report["date"], *values)


def find_blocking_games(games: Iterable[Game]) -> dict[int, int | None]:
    """Map each game to the first earlier accepted game with the same date and a shared player."""
    accepted, blocked_by = [], {}
    for game in sorted(games):
        players = {game.player1, game.player2}
        conflicts = [
            other.seq
            for other in accepted
            if other.date == game.date and players & {other.player1, other.player2}
        ]
        blocked_by[game.seq] = min(conflicts, default=None)
        if not conflicts:
            accepted.append(game)
    return blocked_by


def connected_components(edges: Iterable[tuple]) -> dict[Hashable, Hashable]:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def top_player_overlaps(players_by_deck: dict[str, set[str]], k: int) -> list[tuple]:
    """Return each deck's top ``k`` decks by Jaccard similarity of players, comparing all pairs."""
    ranked = []
    for deck, players in players_by_deck.items():
        candidates = [
            (
                len(players & other_players) / len(players | other_players),
                other,
                len(players & other_players),
            )
            for other, other_players in players_by_deck.items()
            if other != deck and players & other_players
        ]
        for rank, (similarity, other, shared) in enumerate(
            sorted(candidates, reverse=True)[:k], 1
        ):
            ranked.append((deck, rank, other, shared, similarity))
    return ranked


def bradley_terry(sides: list[tuple[str, str, bool]], iterations: int) -> list[tuple]:
    """Compute each deck's games, wins and rating from ``(deck, opposing deck, won)`` rows."""
    games = Counter(deck for deck, _, _ in sides)
    wins = Counter(deck for deck, _, won in sides if won)
    ratings = dict.fromkeys(games, 1.0)
    for _ in range(iterations):
        denominators = {deck: 2 / (rating + 1) for deck, rating in ratings.items()}
        for deck, opponent, _ in sides:
            denominators[deck] += 1 / (ratings[deck] + ratings[opponent])
        ratings = {deck: (wins[deck] + 1) / denominators[deck] for deck in ratings}
    return [(deck, games[deck], wins[deck], rating) for deck, rating in ratings.items()]


def weekly_elo(sides: list[tuple]) -> list[tuple]:
    """Compute games and Elo rating per player and week from ``(week, player, opponent, won)`` rows."""
    ratings, history = defaultdict(lambda: 1500.0), []
    for week in sorted({side[0] for side in sides}):
        residuals_by_player = defaultdict(list)
        for _, player, opponent, won in (side for side in sides if side[0] == week):
            expected = 1 / (1 + 10 ** ((ratings[opponent] - ratings[player]) / 400))
            residuals_by_player[player].append(won - expected)
        for player, residuals in residuals_by_player.items():
            ratings[player] += 200 * sum(residuals) / (len(residuals) + 5)
            history.append((player, week, len(residuals), ratings[player]))
    return history
