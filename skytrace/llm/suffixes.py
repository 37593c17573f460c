"""Suffix arrays by linear grouping."""

from collections import Counter

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a sequence of small numbers, in ascending order.

    First, suffixes are grouped by their longest Lyndon prefix. Groups are finished from the
    highest down: each member of a finished group is a child of the nearest position before it
    whose suffix is smaller, and a parent's prefix grows by that child, which moves the parent
    up within its own group. Then every group is put in order in one pass over the suffixes
    from the smallest up, because suffixes of one group rank as what follows their prefixes.
    Both passes take linear time, and no names are assigned again."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    first = np.searchsorted(text[order], text)  # of each suffix: where its group starts
    ends = np.searchsorted(text[order], text, "right")
    end = np.zeros(n + 1, np.int64)
    end[first] = ends
    order, group, end = order.tolist(), first.tolist(), end.tolist()
    place = [0] * n
    for i, suffix in enumerate(order):
        place[suffix] = i
    smaller = [-1] * n  # the nearest smaller suffix before each

    top = n
    while top:
        low = group[order[top - 1]]
        if top - low == 1:
            i = order[low]
            p = i - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p]
            smaller[i] = p
            levels = ((p,),) if p >= 0 else ()
        else:
            parents = []
            for i in sorted(order[low:top]):
                p = i - 1
                while p >= 0 and group[p] >= low:
                    p = smaller[p]
                smaller[i] = p
                if p >= 0:
                    parents.append(p)
            counts = Counter(parents)
            if len(counts) == len(parents):
                levels = (parents,)
            else:
                by_count: dict[int, list[int]] = {}
                for p, c in counts.items():
                    by_count.setdefault(c, []).append(p)
                levels = [by_count[c] for c in sorted(by_count, reverse=True)]
        for level in levels:  # parents with most children of this group go highest
            before: dict[int, int] = {}
            for p in level:
                g = group[p]
                last = end[g] - 1
                before.setdefault(g, last + 1)
                other, at = order[last], place[p]
                order[at], place[other] = other, at
                order[last], place[p] = p, last
                end[g] = last
            for g, stop in before.items():
                start = end[g]
                end[start] = stop
                if start != g:
                    for k in range(start, stop):
                        group[order[k]] = start
        top = low

    free = list(range(n + 1))  # next free place of each group
    out = [0] * n
    last, rank = n, 0
    while True:
        i, stop = last - 1, smaller[last] if last < n else -1
        while i != stop:
            g = group[i]
            out[free[g]] = i
            free[g] += 1
            i = smaller[i]
        if rank == n:
            break
        last, rank = out[rank], rank + 1
    return np.array(out, np.int64)
