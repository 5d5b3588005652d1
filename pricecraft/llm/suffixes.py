"""Suffix arrays in numpy for many short sequences laid end to end."""

from __future__ import annotations

import numpy as np


def suffix_order(
    symbols: np.ndarray, ends: np.ndarray, depth: int | None = None, step: int = 1
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of ``symbols`` (non-negative integers) and its ranks by length.

    ``ends[i]`` is where the sequence that position ``i`` belongs to ends;
    suffixes stop there. Larsson-Sadakane refinement: suffixes are ordered by
    their first symbol, then by twice as many symbols at each pass, sorting
    only those that are still tied. ``ranks[k]`` is equal for two suffixes
    exactly if their first ``step * 2**k`` symbols, or all if both have fewer, are equal. With ``depth``, refinement ends once
    that many symbols are compared. With ``step``, each symbol stands for that
    many characters from its position on, and lengths are multiples of it.
    """
    n = len(symbols)
    order = np.argsort(symbols)
    ranks: list[np.ndarray] = []
    first = symbols[order]
    new = np.concatenate(([True], first[1:] != first[:-1]))[:n]
    rank = np.empty(n, np.int64)
    starts = np.flatnonzero(new)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, n)))
    ranks.append(rank)
    slots = np.flatnonzero(_tied(new))  # places in the order whose suffix is tied with a neighbour
    width = step
    while len(slots) and (depth is None or width < depth):
        at = order[slots]
        beyond = at + width
        inside = beyond < ends[at]
        follow = np.where(inside, rank[np.where(inside, beyond, 0)] + 1, 0)
        key = rank[at] * (n + 1) + follow
        sort = np.argsort(key)
        at, key = at[sort], key[sort]
        order[slots] = at
        new = np.concatenate(([True], key[1:] != key[:-1]))
        starts = np.flatnonzero(new)
        rank = rank.copy()
        rank[at] = np.repeat(slots[starts], np.diff(np.append(starts, len(slots))))
        ranks.append(rank)
        slots = slots[_tied(new) & (key % (n + 1) > 0)]  # equal suffixes that end together stay tied
        width *= 2
    return order, ranks


def _tied(new: np.ndarray) -> np.ndarray:
    """Which places are in groups of two or more, given where groups begin."""
    return ~(new & np.append(new[1:], True)[: len(new)])


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray], ends: np.ndarray, step: int = 1) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in ``order``; 0 for the first.

    Steps down the ranks from the longest to the shortest: where both
    suffixes agree on ``2**k`` more symbols, both move on by as many.
    """
    n = len(order)
    shared = np.zeros(n, np.int64)
    place = np.arange(1, n)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = order[place - 1] + shared[place], order[place] + shared[place]
        inside = (a < ends[order[place - 1]]) & (b < ends[order[place]])
        same = np.zeros(len(place), bool)
        same[inside] = ranks[k][a[inside]] == ranks[k][b[inside]]
        shared[place[same]] += step << k
    left = ends[order] - order
    shared[1:] = np.minimum(shared[1:], np.minimum(left[1:], left[:-1]))
    return shared


def repeated_lengths(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each position, the longest string starting there that also starts elsewhere."""
    longest = np.zeros(len(order), np.int64)
    longest[order] = np.maximum(shared, np.append(shared[1:], 0))
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Positions inside a repeated string of at least ``least`` symbols."""
    n = len(longest)
    at = np.flatnonzero(longest >= least)
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + longest[at], -1)
    return np.cumsum(edge[:n]) > 0
