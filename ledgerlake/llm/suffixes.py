"""Suffix sorting by linear grouping.

Suffixes are first grouped by their first symbol. Groups are then taken from the
highest to the lowest. For each suffix of a group, a pointer finds the nearest one to its left in a lower
group; those so found have the group's suffixes as the next part of their Lyndon prefixes, and move up to a new group
right after their own, further for more such parts. At the end each group holds the suffixes of one Lyndon prefix, and
one pass from the lowest suffix upward, along the same pointers, puts every group in order.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an integer array, in ascending order."""
    size = len(symbols) + 1
    values = np.append(symbols.astype(np.int64), symbols.min(initial=0) - 1)  # the end is the smallest symbol
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    lengths = np.diff(np.append(starts, size))
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    group = np.empty(size, np.int64)
    group[order] = np.repeat(starts, lengths)
    at, place, group = order.tolist(), place.tolist(), group.tolist()
    members = [0] * size  # number of suffixes, at the first place of each group
    for start, length in zip(starts.tolist(), lengths.tolist()):
        members[start] = length
    lower = [-1] * size
    end = size
    while end > 0:
        first = group[at[end - 1]]
        if end - first == 1:
            i = at[first]
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = lower[j]
            lower[i] = j
            end = first
            if j >= 0:
                own = group[j]
                last = own + members[own] - 1
                if last > own:
                    p, other = place[j], at[last]
                    at[p], at[last], place[other], place[j] = other, j, p, last
                    members[own] -= 1
                    members[last] = 1
                    group[j] = last
            continue
        found: dict[int, int] = {}
        for i in sorted(at[first:end]):
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = lower[j]
            lower[i] = j
            found[j] = found.get(j, 0) + 1
        end = first
        found.pop(-1, None)
        times = sorted(set(found.values()), reverse=True)
        for count in times:
            moved = [j for j, n in found.items() if n == count] if len(times) > 1 else found
            new = []
            for j in moved:  # to the end of its group
                own = group[j]
                left = members[own] - 1
                last = own + left
                p, other = place[j], at[last]
                at[p], at[last], place[other], place[j] = other, j, p, last
                members[own] = left
                new.append((j, own))
            for j, own in new:
                start = own + members[own]
                if group[j] != start:
                    group[j] = start
            for j, own in new:
                members[group[j]] = 0
            for j, own in new:
                members[group[j]] += 1
    head = list(range(size))
    done = [False] * size
    result = [0] * size
    result[0] = size - 1
    done[size - 1] = True
    for k in range(size):
        j = result[k] - 1
        while j >= 0 and not done[j]:
            own = group[j]
            result[head[own]] = j
            head[own] += 1
            done[j] = True
            j = lower[j]
    return np.array(result[1:], dtype=np.int64)
