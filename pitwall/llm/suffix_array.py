"""Suffix array of a byte string by grouping suffixes, in linear time and without recursion (after Baier, 2016)."""

from __future__ import annotations

from collections import defaultdict


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in lexicographic order, a shorter suffix before a longer one that it begins.

    First all suffixes are grouped by their Lyndon prefix, the longest prefix
    that is smaller than all of its own suffixes. Groups start out as first
    letters and are visited from the greatest down. The previous smaller suffix
    of each member gains the group's prefix at its end, and rises into a group
    of its own above the suffixes that don't; more repeats rise higher. Then the
    suffixes are put in order within the groups: each is placed right after the
    suffix that follows its Lyndon prefix has been.
    """
    n = len(text)
    counts = [0] * 256
    for letter in range(256):
        counts[letter] = text.count(letter)
    # A group is named by its first place in the suffix array; ``end`` is its last one, ``name_at`` leads back from there.
    first, place = [0] * 256, 0
    end, name_at = [0] * n, [0] * n
    for letter in range(256):
        if counts[letter]:
            first[letter] = place
            end[place] = place + counts[letter] - 1
            name_at[end[place]] = place
            place += counts[letter]
    group = [first[letter] for letter in text]
    members: dict[int, list[int]] = defaultdict(list)
    for i, g in enumerate(group):
        members[g].append(i)

    smaller = [-1] * n                   # previous smaller suffix
    # Place i + 1 stands for suffix i, place 0 for none. ``before`` leads from a visited place towards the nearest
    # earlier one that isn't.
    before = list(range(-1, n))
    visited = bytearray(n + 1)
    top = n - 1
    while top >= 0:
        g = name_at[top]
        own = [s for s in members.pop(g) if group[s] == g]
        for s in own:
            visited[s + 1] = 1
        if len(own) == 1:
            s = own[0]
            p = s
            while visited[p]:
                p = before[p]
            before[s + 1] = p
            smaller[s] = p - 1
            if p:
                u = group[p - 1]
                last = end[u]
                if last > u:
                    end[u] = last - 1
                    name_at[last - 1] = u
                    end[last] = last
                    name_at[last] = last
                    group[p - 1] = last
                    members[last].append(p - 1)
        else:
            repeats: dict[int, int] = {}
            for s in own:
                p = s
                while visited[p]:
                    p = before[p]
                q = s
                while visited[q]:
                    before[q], q = p, before[q]
                before[s + 1] = p
                smaller[s] = p - 1
                if p:
                    repeats[p - 1] = repeats.get(p - 1, 0) + 1
            rising: dict[tuple[int, int], list[int]] = defaultdict(list)
            for p, k in repeats.items():
                rising[-k, group[p]].append(p)
            for k, u in sorted(rising) if len(rising) > 1 else rising:
                up = rising[k, u]
                last = end[u]
                new = last - len(up) + 1
                if new > u:
                    end[u] = new - 1
                    name_at[new - 1] = u
                    end[new] = last
                    name_at[last] = new
                    for p in up:
                        group[p] = new
                    members[new] = up
        top = g - 1

    order = [-1] * n
    free = list(range(n))                # next free place of each group
    placed = bytearray(n)
    s = n - 1
    i = -1
    while True:
        while s >= 0 and not placed[s]:
            g = group[s]
            order[free[g]] = s
            free[g] += 1
            placed[s] = 1
            s = smaller[s]
        i += 1
        if i == n:
            return order
        s = order[i] - 1
