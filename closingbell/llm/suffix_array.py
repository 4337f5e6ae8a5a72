"""Suffix arrays by linear grouping.

Every suffix begins with its Lyndon prefix, the longest prefix that is smaller than all its own
proper suffixes. The first phase sorts suffixes into groups of equal Lyndon prefix: groups are
taken in descending order, and each suffix of a group extends the prefix of the nearest suffix
before it that lies in a smaller group. The second phase runs through the array once and puts
the suffixes that precede each entry at the front of their groups. Symbols are never renamed and
nothing is sorted recursively.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols`` (non-negative integers) in ascending order."""
    text = [*symbols, -1]
    n = len(text)
    members: dict[int, list[int]] = defaultdict(list)
    for i, symbol in enumerate(text):
        members[symbol].append(i)
    # a group is named by where it starts in the suffix array
    group, size, start_of = [0] * n, [0] * (n + 1), [0] * (n + 1)
    start, by_start = 0, {}
    for symbol in sorted(members):
        own = members[symbol]
        for i in own:
            group[i] = start
        by_start[start], size[start] = own, len(own)
        start_of[start + len(own)] = start
        start += len(own)

    smaller = [-1] * n  # the nearest suffix before this one that lies in a smaller group
    end = n
    while end:
        start = start_of[end]
        own = [i for i in by_start.pop(start) if group[i] == start]
        if len(own) > 1:
            own.sort()
        extended: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                extended[j] = extended.get(j, 0) + 1
        if extended:
            if len(extended) == 1:
                ((j, _),) = extended.items()
                moves = [(group[j], [j])]
            else:
                parts: dict[tuple[int, int], list[int]] = defaultdict(list)
                for j, times in extended.items():
                    parts[-times, group[j]].append(j)
                moves = [(old, moved) for (_, old), moved in sorted(parts.items())]
            for old, moved in moves:
                if len(moved) == size[old]:
                    continue
                # the extended suffixes become the group right after the one they leave
                size[old] -= len(moved)
                new = old + size[old]
                start_of[new + len(moved)], start_of[new] = new, old
                by_start[new], size[new] = moved, len(moved)
                for j in moved:
                    group[j] = new
        end = start

    array, free, placed = [0] * n, list(range(n)), [False] * n
    array[0] = n - 1
    placed[n - 1] = True
    for k in range(n):
        i = array[k] - 1
        while i >= 0 and not placed[i]:
            at = group[i]
            array[free[at]] = i
            free[at] += 1
            placed[i] = True
            i = smaller[i]
    return array[1:]
