"""Repeated strings in a set of short texts, from merged Burrows-Wheeler transforms.

Each shard of texts is suffix-sorted on its own. The shards' transforms are
then merged without sorting suffixes again: an interleave says from which
shard each place of the merged order comes. It starts as one shard after the
other, and every round refines it by more leading characters, found by
stepping back through the transforms. A transform here holds the eight letters
before each suffix instead of one, so 100 characters take 13 rounds. Places that
have not been told apart after n characters start with the same n: the repeated
intervals. Suffixes that are shorter than that drop out on the way.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SHARD_BYTES = 40_000
#: Letters that one step back through a transform covers.
STEP = 8


def _in_order(numbers: np.ndarray) -> np.ndarray:
    """Stable order of numbers from 0 to 2**32; numpy sorts 16 bits at a time in linear time."""
    order = np.argsort(numbers.astype(np.uint16), kind="stable")
    high = (numbers >> 16).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


class Shard:
    """Suffix order and Burrows-Wheeler transform of some texts, each closed by its own end mark."""

    def __init__(self, texts: list[bytes], first: int):
        sizes = np.array([len(t) + 1 for t in texts])
        text = np.repeat(np.arange(len(texts)), sizes)
        closing = np.cumsum(sizes) - 1
        room = closing[text] - np.arange(len(text))
        codes = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8)

        # The first seven characters as one number; the end mark and what follows it count 0, letters more.
        letters = np.append(codes.astype(np.int64) + 1, np.zeros(7, np.int64))
        letters[closing] = 0
        start = np.zeros(len(codes), np.int64)
        for i in range(7):
            start = start << 9 | np.where(room > i, letters[i : i + len(codes)], 0)
        order = np.argsort(start, kind="stable")
        # End marks differ, so suffixes that reach theirs are told apart by their texts.
        fresh = np.append(False, (start[order][1:] != start[order][:-1]) | (room[order][1:] < 7))
        rank, width = np.empty(len(codes), np.int64), 7
        rank[order] = np.cumsum(fresh)
        while rank[order[-1]] < len(order) - 1:
            after = np.zeros_like(rank)
            after[:-width] = rank[width:] + 1
            key = rank * (len(rank) + 1) + after
            order = np.argsort(key)
            rank[order] = np.cumsum(np.append(False, key[order][1:] != key[order][:-1]))
            width *= 2

        self.text = first + text[order]
        self.offset = order - (closing - sizes + 1)[text[order]]
        self.room = room[order]
        padded = np.append(np.zeros(STEP, np.uint8), codes)
        self.before = np.ascontiguousarray(sliding_window_view(padded, STEP)).view(">u8")[order, 0].astype(np.uint64)


def merge(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of at least ``depth`` characters, ordered by as many: text, offset, interval.

    Suffixes of one interval start with the same ``depth`` characters. Where all
    suffixes differ earlier, shorter ones may be among them.
    """
    text, offset, room, before = (np.concatenate([getattr(s, name) for s in shards]) for name in ("text", "offset", "room", "before"))
    shard = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), [len(s.text) for s in shards])
    interval = np.zeros(len(text), np.int64)
    entry = np.arange(len(text))  # the place in its shard's order, shards in a row

    done = 0
    for width in [depth % STEP] * (depth % STEP > 0) + [STEP] * (depth // STEP):
        if done <= depth % STEP:  # the width is new
            letters = np.unique(before & np.uint64(2 ** (8 * width) - 1), return_inverse=True)[1]
        done += width
        steps = np.flatnonzero(offset[entry] >= width)
        stepped = letters[entry[steps]]
        order = _in_order(stepped)
        steps, stepped = steps[order], stepped[order]
        old = interval[steps]
        interval = np.cumsum(np.append(False, (stepped[1:] != stepped[:-1]) | (old[1:] != old[:-1]))[: len(steps)])
        source = shard[entry[steps]]
        entry = np.empty(len(steps), np.int64)
        entry[np.argsort(source, kind="stable")] = np.flatnonzero(room >= done)
        if not len(interval) or interval[-1] == len(interval) - 1:
            break
    return text[entry], offset[entry], interval


def repeats(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every (text, offset) whose ``length`` bytes also start earlier, in this text or one before."""
    shards, at, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SHARD_BYTES or i == len(texts) - 1:
            shards.append(Shard(texts[at : i + 1], at))
            at, size = i + 1, 0
    text, offset, interval = merge(shards, length)
    sizes = np.array([len(t) for t in texts])
    whole = np.flatnonzero(offset + length <= sizes[text])
    text, offset, interval = text[whole], offset[whole], interval[whole]
    order = np.lexsort((offset, text, interval))
    again = order[1:][interval[order[1:]] == interval[order[:-1]]]
    return text[again], offset[again]
