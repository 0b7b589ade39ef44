"""A minimal perfect hash over a fixed set of byte strings, looked up for many strings at once.

Every string of the set has a slot of its own and no slot is empty.  The strings
are dealt to buckets by their digest; the fullest bucket first, each gets the
first shift that moves all its strings to free slots.  A look-up compares the
string in the slot, so strings outside the set are never taken for members.
"""

from __future__ import annotations

import numpy as np

#: Strings to a bucket, on average.
LOAD = 4

#: Shifts tried at once for a bucket.
TRIES = 256


def _digests(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit FNV-1a digests of the slices of ``letters``."""
    found = np.full(len(starts), 0xCBF29CE484222325, np.uint64)
    live, at = np.arange(len(starts)), 0
    while len(live := live[lengths[live] > at]):
        found[live] = (found[live] ^ letters[starts[live] + at]) * np.uint64(0x100000001B3)
        at += 1
    return found


def _slots(digests: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    mixed = (digests ^ (digests >> np.uint64(32))) + shifts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(27))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots for the distinct byte strings ``keys``; :meth:`find` gives a string's place in that list."""

    def __init__(self, keys: list[bytes]):
        size = len(keys)
        lengths = np.fromiter(map(len, keys), np.int64, size)
        starts = np.cumsum(lengths) - lengths
        self.letters = np.frombuffer(b"".join(keys), np.uint8)
        self.longest = int(lengths.max(initial=0))
        digests = _digests(self.letters, starts, lengths)
        if len(np.unique(digests)) < size:
            raise ValueError("the keys repeat or share a digest")
        self.shifts = np.zeros(size // LOAD + 1, np.int64)
        self.order = np.full(size, -1)
        buckets = (digests % np.uint64(len(self.shifts))).astype(np.int64)
        members = np.split(np.argsort(buckets, kind="stable"), np.cumsum(np.bincount(buckets, minlength=len(self.shifts)))[:-1])
        for bucket in sorted(range(len(members)), key=lambda b: -len(members[b])):
            if len(members[bucket]):
                self._place(bucket, members[bucket], digests)
        self.starts, self.lengths = starts[self.order], lengths[self.order]

    def _place(self, bucket: int, members: np.ndarray, digests: np.ndarray) -> None:
        shift = 0
        while True:
            shifts = np.arange(shift, shift + TRIES)
            slots = _slots(digests[members][None, :], shifts[:, None], len(self.order))
            free = (self.order[slots] < 0).all(axis=1)
            for row in np.flatnonzero(free):
                if len(np.unique(slots[row])) == len(members):
                    self.shifts[bucket] = shifts[row]
                    self.order[slots[row]] = members
                    return
            shift += TRIES

    def find(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Place in ``keys`` of each slice of ``letters``, or -1."""
        found = np.full(len(starts), -1)
        if not len(self.order):
            return found
        live = np.flatnonzero(lengths <= self.longest)
        digests = _digests(letters, starts[live], lengths[live])
        slots = _slots(digests, self.shifts[(digests % np.uint64(len(self.shifts))).astype(np.int64)], len(self.order))
        same = self.lengths[slots] == lengths[live]
        live, slots = live[same], slots[same]
        found[live] = self.order[slots]
        at = 0
        while len(live):
            more = lengths[live] > at
            live, slots = live[more], slots[more]
            same = letters[starts[live] + at] == self.letters[self.starts[slots] + at]
            found[live[~same]] = -1
            live, slots = live[same], slots[same]
            at += 1
        return found
