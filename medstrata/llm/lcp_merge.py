"""Front-coded runs of sorted byte strings, and merging them without comparing known prefixes again."""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix


def front_code(ordered: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted strings: how much each shares with the one before it, and the rest of it."""
    shared, rests, before = [], [], b""
    for text in ordered:
        same = len(commonprefix((before, text)))
        shared.append(same)
        rests.append(text[same:])
        before = text
    return shared, rests


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merges front-coded runs by a loser tree: run, place in it, prefix shared with the last string out, string.

    Every waiting string knows how much it shares with the last one out. Of
    two, the one sharing more comes first; only if they share equally much are they
    compared, from there on, and the loser then knows what it shares with the winner.
    """
    width = 1
    while width < len(runs):
        width *= 2
    places = [0] * width
    texts: list[bytes | None] = [run[1][0] if run[1] else None for run in runs] + [None] * (width - len(runs))
    shared = [0] * width
    losers = [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; ties go to the earlier run."""
        one, other = texts[a], texts[b]
        if one is None or other is None:
            return (b, a) if one is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        at = shared[a]
        same = at + len(commonprefix((one[at:], other[at:])))
        if one[same:] <= other[same:] if a < b else one[same:] < other[same:]:
            shared[b] = same
            return a, b
        shared[a] = same
        return b, a

    def build(node: int) -> int:
        if node >= width:
            return node - width
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while (text := texts[winner]) is not None:
        yield winner, places[winner], shared[winner], text
        places[winner] += 1
        prefixes, rests = runs[winner]
        if places[winner] < len(rests):
            shared[winner] = prefixes[places[winner]]
            texts[winner] = text[: shared[winner]] + rests[places[winner]]
        else:
            texts[winner] = None
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
