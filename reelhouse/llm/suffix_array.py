"""Suffix sorting by linear grouping, without recursion or renaming.

Suffixes are grouped by the longest Lyndon word that they begin with.  Starting from
groups by first symbol, the largest group comes first: each of its suffixes points to the
nearest one before it that lies in a smaller group, and the suffixes pointed at move into
larger groups of their own.  Once all groups are final, one pass over the array emits
every group's order: a suffix that has its place gives the one before it the next place
of its group, and so on along the pointers.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Starts of all suffixes in ascending order; a suffix comes before the longer ones that it begins."""
    n = len(symbols)
    member = sorted(range(n), key=symbols.__getitem__)  # suffixes, group by group
    place, group, end = [0] * n, [0] * n, [0] * (n + 1)  # a group is known by its first place
    for at, i in enumerate(member):
        place[i] = at
        group[i] = group[member[at - 1]] if at and symbols[member[at - 1]] == symbols[i] else at
        end[group[i]] = at + 1
    smaller = [-1] * n  # the nearest suffix before this one in a smaller group
    above = n
    while above:
        own = group[member[above - 1]]
        times: dict[int, int] = {}
        for i in sorted(member[own:above]):
            before = i - 1
            while before >= 0 and group[before] >= own:
                before = smaller[before]
            smaller[i] = before
            if before >= 0:
                times[before] = times.get(before, 0) + 1
        # Those pointed at most often go furthest up; equal ones of a group stay together.
        moving: dict[tuple[int, int], list[int]] = {}
        for i, n_times in times.items():
            moving.setdefault((-n_times, group[i]), []).append(i)
        for _, old in sorted(moving):
            leaving = moving[_, old]
            new = end[old] - len(leaving)
            if new == old:
                continue  # the whole group moves, so it is where it has to be
            for last, i in zip(range(end[old] - 1, new - 1, -1), leaving):
                other, at = member[last], place[i]
                member[at], place[other] = other, at
                member[last], place[i] = i, last
            for i in leaving:
                group[i] = new
            end[new], end[old] = end[old], new
        above = own
    return _emit(n, group, smaller)


def _emit(n: int, group: list[int], smaller: list[int]) -> list[int]:
    order, free, placed = [-1] * n, list(range(n)), [False] * n
    for at in range(-1, n):
        i = (order[at] if at >= 0 else n) - 1
        while i >= 0 and not placed[i]:
            order[free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = True
            i = smaller[i]
    return order


def common_prefixes(symbols: Sequence[int], order: Sequence[int]) -> list[int]:
    """For each suffix in order, the length of the prefix that it shares with the one before."""
    n = len(symbols)
    rank, shared, length = [0] * n, [0] * n, 0
    for at, i in enumerate(order):
        rank[i] = at
    for i in range(n):
        if rank[i]:
            j = order[rank[i] - 1]
            while i + length < n and j + length < n and symbols[i + length] == symbols[j + length]:
                length += 1
            shared[rank[i]] = length
            length -= length > 0
        else:
            length = 0
    return shared
