"""Sorted runs of suffixes: front coding, and merging that never compares a known prefix again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which the first ``known`` bytes are given."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """For each sorted string the prefix it shares with the one before, and the rest."""
    shared, rests, last = [], [], b""
    for string in strings:
        n = common_prefix(last, string)
        shared.append(n)
        rests.append(string[n:])
        last = string
    return shared, rests


def merge_runs(runs: Sequence[tuple[Sequence[int], Sequence[bytes]]]) -> Iterator[tuple[bytes, int, int, int]]:
    """Merges front-coded runs with a loser tree.

    Yields each string with its common prefix with the string before, its run and its place
    there.  Each waiting string keeps its common prefix with the last string that beat it, so
    two of them are only compared beyond a prefix that both share with that winner.
    """
    heads: list[bytes | None] = [None] * len(runs)
    places, known = [-1] * len(runs), [0] * len(runs)

    def advance(run: int) -> None:
        shared, rests = runs[run]
        places[run] += 1
        at = places[run]
        if at < len(rests):
            known[run] = shared[at]
            heads[run] = (heads[run] or b"")[:shared[at]] + rests[at]
        else:
            heads[run] = None

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's known prefix is then the one it shares with the winner."""
        left, right = heads[a], heads[b]
        if left is None or right is None:
            return (b, a) if left is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        n = common_prefix(left, right, known[a])
        if left[n:n + 1] <= right[n:n + 1]:
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    for run in range(len(runs)):
        advance(run)
        known[run] = 0
    size = len(runs)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while size and heads[best] is not None:
        yield heads[best], known[best], best, places[best]
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
