"""Joins of token sets by Jaccard similarity over a tree of signatures.

A set's signature is a bitmap with a bit for each token's hash. A node of the
tree holds the bitmaps of all sets below it combined with OR, the range of
their sizes, and the most tokens that any of them loses to shared bits. From
these follows the largest overlap that two sets from two nodes can have, and
pairs of nodes that stay below the needed overlap are dropped whole.
"""

from __future__ import annotations

import numpy as np

#: Nodes that one node of the next level takes together.
FAN_OUT = 4


def similar(one: np.ndarray, other: np.ndarray, percent: int = 80) -> bool:
    """True if two sets (sorted, without repeats) have a Jaccard similarity of ``percent`` or more."""
    small, large = sorted((one, other), key=len)
    if 100 * len(small) < percent * len(large):
        return False
    places = np.searchsorted(large, small)
    places[places == len(large)] = 0
    both = int(np.count_nonzero(large[places] == small))
    return 100 * both >= percent * (len(one) + len(other) - both)


class Groups:
    """Sets that are linked so far, each by the number of its group."""

    def __init__(self, count: int):
        self.of = np.arange(count)
        self._members = {i: [i] for i in range(count)}

    def join(self, one: int, other: int) -> None:
        a, b = self.of[one], self.of[other]
        if len(self._members[a]) < len(self._members[b]):
            a, b = b, a
        moved = self._members.pop(b)
        self.of[moved] = a
        self._members[a] += moved

    def linked(self) -> list[list[int]]:
        """The groups of two or more sets."""
        return [members for members in self._members.values() if len(members) > 1]


class _Level:
    """One level of the tree: what each node knows of the sets below it."""

    def __init__(self, bits: np.ndarray, least: np.ndarray, most: np.ndarray, lost: np.ndarray):
        self.bits, self.least, self.most, self.lost = bits, least, most, lost

    def above(self) -> _Level:
        firsts = np.arange(0, len(self.least), FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bits, firsts), np.minimum.reduceat(self.least, firsts),
            np.maximum.reduceat(self.most, firsts), np.maximum.reduceat(self.lost, firsts),
        )


def _tree(sets: list[np.ndarray]) -> list[_Level]:
    """The levels of the tree, from the sets to the root."""
    sizes = np.array([len(s) for s in sets])
    # About a quarter of the bits of a middling set are taken.
    width = int(np.clip(1 << int(4 * np.median(sizes)).bit_length(), 256, 1 << 14))
    taken = np.zeros((len(sets), width), bool)
    for row, tokens in zip(taken, sets):
        row[tokens & np.uint64(width - 1)] = True
    bits = np.packbits(taken, axis=1).view(np.uint64)
    levels = [_Level(bits, sizes, sizes, sizes - taken.sum(axis=1))]
    while len(levels[-1].least) > 1:
        levels.append(levels[-1].above())
    return levels


def link_similar(
    sets: list[np.ndarray], percent: int = 80, linked: np.ndarray | None = None, first: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect every two that similar pairs connect.

    ``linked`` gives the groups of sets known to be connected. With ``first``
    (true or false per set) only pairs of a true and any other set are sought.
    Two nodes whose sets all lie in one group are dropped as well, so many near
    copies cost little more than one comparison each.
    """
    count = len(sets)
    if count < 2:
        return []
    # Near copies share their smallest token more often than not, and so come to stand together.
    order = sorted(range(count), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    groups, links = Groups(count), []
    if linked is not None:
        heads: dict[int, int] = {}
        for place, group in enumerate(np.asarray(linked)[order].tolist()):
            if heads.setdefault(group, place) != place:
                groups.join(heads[group], place)
    wanted = np.ones(count, bool) if first is None else np.asarray(first)[order]

    def compare(a: int, b: int) -> None:
        if groups.of[a] != groups.of[b] and (wanted[a] or wanted[b]) and similar(sets[a], sets[b], percent):
            groups.join(a, b)
            links.append((order[a], order[b]))

    for place in range(1, count):
        compare(place - 1, place)
        compare(0, place)
    levels = _tree(sets)
    ones = others = np.zeros(1, int)
    for number in reversed(range(len(levels))):
        level = levels[number]
        step = FAN_OUT ** number
        firsts = np.arange(0, count, step)
        low, high = np.minimum.reduceat(groups.of, firsts), np.maximum.reduceat(groups.of, firsts)
        some = np.logical_or.reduceat(wanted, firsts)
        kept_ones, kept_others = [], []
        for at in range(0, len(ones), 65536):
            a, b = ones[at:at + 65536], others[at:at + 65536]
            keep = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])) & (some[a] | some[b])
            keep &= (100 * level.most[b] >= percent * level.least[a]) & (100 * level.most[a] >= percent * level.least[b])
            a, b = a[keep], b[keep]
            common = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype=np.int64)
            overlap = common + np.minimum(level.lost[a], level.lost[b])
            keep = (100 + percent) * overlap >= percent * (level.least[a] + level.least[b])
            kept_ones.append(a[keep])
            kept_others.append(b[keep])
        if not any(map(len, kept_ones)):
            return links
        ones, others = np.concatenate(kept_ones), np.concatenate(kept_others)
        if number:
            size = len(levels[number - 1].least)
            steps = np.arange(FAN_OUT)
            ones, others = (
                np.repeat(ones * FAN_OUT, FAN_OUT**2) + np.tile(np.repeat(steps, FAN_OUT), len(ones)),
                np.repeat(others * FAN_OUT, FAN_OUT**2) + np.tile(steps, len(others) * FAN_OUT),
            )
            keep = (ones <= others) & (others < size)
            ones, others = ones[keep], others[keep]
    for a, b in zip(ones.tolist(), others.tolist()):
        if a != b:
            compare(a, b)
    return links
