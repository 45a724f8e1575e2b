"""Sorted runs of strings that store only what differs from the string before, and their merge."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of two strings that agree on their first `start` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[start:n], "big") ^ int.from_bytes(b[start:n], "big")
    return n - (differ.bit_length() + 7) // 8


def write_run(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings of at most 255 bytes as shared prefix lengths, tail lengths and tails."""
    shared, previous = [], b""
    for s in strings:
        shared.append(common_prefix(previous, s))
        previous = s
    tails = [s[n:] for s, n in zip(strings, shared)]
    return bytes(shared), bytes(map(len, tails)), b"".join(tails)


def read_run(shared: bytes, lengths: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
    """(prefix shared with the string before, string) of a written run."""
    at, string = 0, b""
    for n, length in zip(shared, lengths):
        string = string[:n] + tails[at : at + length]
        at += length
        yield n, string


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """(run, prefix shared with the string before, string) of all runs in order.

    A loser tree whose entries remember the prefix that they share with the
    last string put out: the one that shares more comes first, and only equal
    prefixes are compared, from there on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    shared, current = [0] * leaves, [None] * leaves
    for r, run in enumerate(runs):
        shared[r], current[r] = next(run, (0, None))
        shared[r] = 0

    def first(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        x, y = current[a], current[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_prefix(x, y, shared[a])
        if x[n : n + 1] <= y[n : n + 1]:
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    losers = [0] * leaves
    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = first(winners[2 * node], winners[2 * node + 1])
    top = winners[1]
    while current[top] is not None:
        yield top, shared[top], current[top]
        shared[top], current[top] = next(runs[top], (0, None))
        node = (top + leaves) // 2
        while node:
            top, losers[node] = first(top, losers[node])
            node //= 2


def prefix_classes(shared: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the groups of sorted strings that agree on their first `length` bytes."""
    return np.cumsum(shared < length)
