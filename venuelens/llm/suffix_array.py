"""Suffix arrays by linear grouping (Baier, 2016).

Suffixes are first grouped by their longest Lyndon prefix.  Groups are taken in
descending order: each of a group's suffixes looks back, over pointers already set, to
the nearest suffix in a lower group, whose prefix then grows by this group's and which
moves to a new group just above its old one.  When all groups are done, a suffix's rank
in its group is that of the suffix after its Lyndon prefix, so ranks are handed out in
one ascending pass, with no renaming and no recursion.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an integer sequence, in lexicographic order."""
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    text = [*(np.unique(symbols, return_inverse=True)[1] + 1).tolist(), 0]

    # A group has its suffixes, its prefix length and the next lower group.
    order = np.argsort(text, kind="stable").tolist()
    members: list[list[int]] = []
    length: list[int] = []
    group = [0] * (n + 1)
    last = -1
    for i in order:
        if text[i] != last:
            last = text[i]
            members.append([])
            length.append(1)
        group[i] = len(members) - 1
        members[-1].append(i)
    lower = list(range(-1, len(members) - 1))
    upper = [*range(1, len(members)), -1]

    back = [-1] * (n + 1)              # nearest earlier suffix in a lower group
    done = bytearray(n + 1)
    ranked: list[int] = []             # groups in descending order
    g = len(members) - 1
    while g >= 0:
        here = members[g] = [i for i in members[g] if group[i] == g]
        if here:
            ranked.append(g)
        for i in here:
            done[i] = 1
        runs: dict[int, int] = {}      # earlier suffix -> how often this prefix follows it
        for i in here:
            j = i - 1
            while j >= 0 and done[j]:
                j = back[j]
            back[i] = j
            if j >= 0:
                runs[j] = runs.get(j, 0) + 1
        grown: dict[tuple[int, int], list[int]] = {}
        for j, times in runs.items():
            grown.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(grown, reverse=True):     # fewer repeats end up lower
            new, above = len(members), upper[old]
            for j in grown[times, old]:
                group[j] = new
            members.append(grown[times, old])
            length.append(length[old] + times * length[g])
            lower.append(old)
            upper.append(above)
            upper[old] = lower[above] = new
        g = lower[g]

    start = [0] * len(members)
    filled = 0
    for g in reversed(ranked):
        start[g] = filled
        filled += len(members[g])
    before = [-1] * (n + 2)            # suffixes whose Lyndon prefix ends here, as a chain
    chain = [-1] * (n + 1)
    for i in range(n):
        end = i + length[group[i]]
        chain[i], before[end] = before[end], i
    result = [n] * (n + 1)
    start[group[n]] += 1
    for at in range(n + 1):
        i = before[result[at]]
        while i >= 0:
            g = group[i]
            result[start[g]] = i
            start[g] += 1
            i = chain[i]
    return np.array(result[1:], np.int64)
