"""Suffix arrays by grouping suffixes by their Lyndon prefixes, without recursive renaming."""

from __future__ import annotations

from collections import Counter
from collections.abc import Container


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes in ascending order of the suffixes.

    A suffix's Lyndon prefix reaches up to the next smaller suffix. Suffixes with the same Lyndon
    prefix form a group, and groups sort like these prefixes. Within a group, order follows from
    the suffixes after the prefix. So going through the sorted suffixes once, each places those
    whose Lyndon prefix ends where it starts: its left neighbour and, from there, the chain of
    previous smaller suffixes.
    """
    n = len(text)
    after = [0] * n  # next smaller suffix: where the Lyndon prefix ends
    before = [-1] * n  # previous smaller suffix
    for i in range(n - 1, -1, -1):
        own, end = text[i], i + 1
        while end < n and (own < text[end] or own == text[end] and text[i:end] < text[end : after[end]]):
            before[end] = i
            end = after[end]
        after[i] = end

    prefixes = [text[i:end] for i, end in enumerate(after)]
    free, slot = 1, {}  # the empty suffix comes first
    for prefix, size in sorted(Counter(prefixes).items()):
        slot[prefix] = free
        free += size

    order = [n] * (n + 1)
    for rank in range(n + 1):
        suffix = order[rank]
        i = suffix - 1
        while i >= 0 and after[i] == suffix:
            prefix = prefixes[i]
            order[slot[prefix]] = i
            slot[prefix] += 1
            i = before[i]
    return order[1:]


def repeated_starts(text: bytes, length: int, starts: Container[int]) -> set[int]:
    """Those ``starts`` whose next ``length`` bytes also begin at another of them."""
    found: set[int] = set()
    last, held = -1, b""
    for i in suffix_array(text):
        if i in starts:
            here = text[i : i + length]
            if here == held:
                found.update((last, i))
            last, held = i, here
    return found
