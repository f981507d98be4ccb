"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them.

Strings are arrays of small integers that end in a single 0. A suffix is *small*
when it sorts before the suffix that follows it in the text. The leftmost small
suffixes of each run are sorted first: one induction pass sorts them by the
stretch up to the next of them, equal stretches get equal names, and while
names repeat, the string of names is sorted the same way. A last pass induces
the order of all suffixes from theirs, in time linear in the length.
"""

from __future__ import annotations

import numpy as np

from .arrays import Hashed

#: Alphabets up to this size are induced a whole character at a time.
_FEW = 300


def suffix_array(text: np.ndarray) -> np.ndarray:
    n = len(text)
    if n < 3:
        return np.arange(n)[::-1]
    step = np.sign(np.diff(text))
    turn = np.where(step != 0, np.arange(n - 1), n - 1)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    small = np.append(np.append(step, 1)[turn] > 0, True)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    induce = _induce_by_character if text.max() < _FEW else _induce_by_position
    order = induce(text, small, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    end = np.append(leftmost[1:] + 1, n)
    stretch = np.zeros(n, np.uint64)
    stretch[leftmost] = Hashed(text).between(leftmost, end) + (end - leftmost).astype(np.uint64)
    names = np.zeros(n, np.int64)
    names[order] = np.append(0, np.cumsum(stretch[order[1:]] != stretch[order[:-1]]))
    if names[order[-1]] + 1 < len(order):
        order = leftmost[suffix_array(names[leftmost])]
    return induce(text, small, order)


def _induce_by_character(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    text = text.astype(np.int16)
    size = int(text.max()) + 1
    cut = np.searchsorted(np.sort(text[seeds]), np.arange(size + 1))
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    large: list[list[np.ndarray]] = [[] for _ in range(size)]
    little: list[list[np.ndarray]] = [[] for _ in range(size)]

    def deal(found: np.ndarray, queues: list[list[np.ndarray]]) -> None:
        if len(found):
            keys = text[found]
            order = np.argsort(keys, kind="stable")
            keys, found = keys[order], found[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            for a, b in zip(starts, np.append(starts[1:], len(keys))):
                queues[keys[a]].append(found[a:b])

    def settle(c: int, queues: list[list[np.ndarray]], kind: bool) -> np.ndarray:
        done, todo = [], np.concatenate(queues[c]) if queues[c] else np.zeros(0, np.int64)
        while len(todo):
            done.append(todo)
            before = todo[todo > 0] - 1
            before = before[small[before] == kind]
            same = text[before] == c
            deal(before[~same], queues)
            todo = before[same]
        return np.concatenate(done) if done else todo

    larges: list[np.ndarray] = []
    for c in range(size):
        larges.append(settle(c, large, False))
        own = seeds[cut[c]:cut[c + 1]]
        deal(own[own > 0] - 1, large)
    parts = []
    for c in range(size - 1, 0, -1):
        smalls = settle(c, little, True)
        before = larges[c][::-1]
        before = before[before > 0] - 1
        deal(before[small[before]], little)
        parts += [smalls, larges[c][::-1]]
    return np.concatenate([*parts, [len(text) - 1]])[::-1]


def _induce_by_position(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    ends = np.cumsum(np.bincount(text))
    front = np.append(np.append(-1, text[:-1]), -1)  # the character before each position; the last stands for an empty slot
    front_small = np.append(False, np.append(small[:-1], False))
    larger, smaller = np.where(front_small, -1, front).tolist(), np.where(front_small, front, -1).tolist()
    heads, tails, out = np.append(0, ends[:-1]).tolist(), ends.tolist(), np.full(len(text), -1)
    keys = text[seeds]
    by_key = np.argsort(keys, kind="stable")
    keys = keys[by_key]
    from_end = np.searchsorted(keys, keys, "right") - np.arange(len(keys))
    out[ends[keys] - from_end] = seeds[by_key]
    out = out.tolist()
    for i in out:  # what the loop adds lies ahead of it
        c = larger[i]
        if c >= 0:
            at = heads[c]
            out[at] = i - 1
            heads[c] = at + 1
    for i in reversed(out):
        c = smaller[i]
        if c >= 0:
            at = tails[c] - 1
            out[at] = i - 1
            tails[c] = at
    return np.array(out)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(before, length): for each position, the suffix sorted just before its own and their common prefix.

    Where the characters in front of both agree, the length is one less than at
    the position before; only the other positions are compared.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    start = np.ones(n, bool)
    inner = before[1:] > 0
    start[1:] = ~inner | (text[:-1] != text[before[1:] - 1])
    start[order[0]] = True
    after_first = order[0] + 1
    if after_first < n:
        start[after_first] = True
    at = np.flatnonzero(start & (np.arange(n) != order[0]))
    other, length, hashed = before[at], np.zeros(len(at), np.int64), Hashed(text)
    room = n - np.maximum(at, other)
    going, step = np.arange(len(at)), 256
    while step:
        fits = going[length[going] + step <= room[going]]
        a, b = at[fits] + length[fits], other[fits] + length[fits]
        equal = fits[hashed.between(a, a + step) == hashed.between(b, b + step)]
        length[equal] += step
        if step < 256 or not len(equal):
            going, step = np.arange(len(at)), step // 2
        else:
            going = equal
    full = np.zeros(n, np.int64)
    full[at] = length + at
    last = np.maximum.accumulate(np.where(start, np.arange(n), 0))
    full = full[last] - np.arange(n)
    full[order[0]] = 0
    return before, full
