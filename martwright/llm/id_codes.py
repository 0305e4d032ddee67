"""Canonical Huffman codes of bounded length for token ids.

The code lengths follow from how often each id occurs (package-merge finds the
best lengths under the bound) and the codes from the lengths alone, so that a
file needs to store only the lengths. Ids are coded in blocks. A block notes the
bit at which every ``STRIDE``-th id starts, and the decoder goes on from all of
these checkpoints at once, with one table lookup for each id.
"""

from __future__ import annotations

import numpy as np

LONGEST = 18
"""Most bits of a code: 2 ** 18 ids can have one, and the table fits a cache."""

STRIDE = 128
"""Ids from one checkpoint of a block to the next."""


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The code length of each id that gives the fewest bits in all, given how
    often each id occurs; 0 for ids that never do."""
    used = np.flatnonzero(counts)
    order = used[np.argsort(counts[used], kind="stable")]
    weights, n = counts[order].astype(np.int64), len(order)
    if n > 1 << longest:
        raise ValueError(f"{n} ids cannot have codes of {longest} bits")
    found = np.zeros(len(counts), np.uint8)
    if n < 2:
        found[order] = 1
        return found
    single, packages = [], np.empty(0, np.int64)
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        at = np.argsort(both, kind="stable")
        single.append(at < n)
        packages = both[at[: len(at) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(n, np.uint8), 2 * n - 2
    for alone in reversed(single):
        ids = np.count_nonzero(alone[:taken])
        lengths[:ids] += 1
        taken = 2 * (taken - ids)
    found[order] = lengths
    return found


class IdCode:
    """Encoder and decoder for the ids that have a length in ``lengths``."""

    def __init__(self, lengths: np.ndarray, longest: int = LONGEST):
        self.longest, self.lengths = longest, lengths.astype(np.int64)
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        shares = 1 << (longest - self.lengths[ids])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = (np.cumsum(shares) - shares) >> (longest - self.lengths[ids])
        listed = np.repeat(ids, shares)
        unused = (1 << longest) - len(listed)
        self.table = np.pad(listed, (0, unused)).astype(np.uint32)
        self.table_lengths = np.pad(np.repeat(self.lengths[ids], shares), (0, unused), constant_values=1)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded ids of a block and its checkpoints (bit offsets)."""
        if not len(ids):
            return b"", np.empty(0, np.uint32)
        lengths, codes = self.lengths[ids], self.codes[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word, room = starts >> 6, 64 - (starts & 63)
        over = np.maximum(lengths - room, 0).astype(np.uint64)
        placed = (codes << np.maximum(room - lengths, 0).astype(np.uint64)) >> over
        packed = np.zeros((int(ends[-1]) + 63) // 64, np.uint64)
        # No code is as long as a word, so one starts in every word but
        # perhaps the last.
        packed[: word[-1] + 1] = np.bitwise_or.reduceat(placed, np.flatnonzero(np.diff(word, prepend=-1)))
        cut = np.flatnonzero(over)
        packed[word[cut] + 1] |= codes[cut] << (np.uint64(64) - over[cut])
        return packed.astype(">u8").tobytes(), starts[::STRIDE].astype(np.uint32)

    def unpack(self, data: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block."""
        padded = data + bytes(STRIDE * self.longest // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,))
        at = checkpoints.astype(np.int64)
        found = np.empty((STRIDE, len(at)), np.uint32)
        unused = np.uint32(32 - self.longest)
        for row in found[: min(count, STRIDE)]:
            slot = (windows[at >> 3].astype(np.uint32) << (at & 7).astype(np.uint32)) >> unused
            row[:] = self.table[slot]
            at += self.table_lengths[slot]
        return found.T.reshape(-1)[:count]
