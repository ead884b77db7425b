"""SuperMinHash signatures of shingle sets.

Every element visits the ``SLOTS`` signature slots in its own order, one slot
per step, and offers ``step + fraction`` to the slot it reaches; a slot keeps
the smallest offer. The order is a random affine permutation modulo the prime
number of slots. Ranks of one element are thus all different, which lowers the
variance of the estimated similarity below that of independent hashes. Once all
slots of a set hold a value of the current step or less, later steps cannot
change it and the set stops early; large sets need one or two steps.
"""

from __future__ import annotations

import numpy as np

from valuerank.llm.text import mix

SLOTS = 127
BAND_ROWS = 4
BANDS = SLOTS // BAND_ROWS
_FRACTION_BITS = 24
_EMPTY = np.uint32(0xFFFFFFFF)


def signatures(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One signature row for each set ``elements[bounds[i]:bounds[i + 1]]``.

    Values are ``step * 2**24 + fraction``. The signature of an empty set
    holds only the largest 32-bit value.
    """
    sets = len(bounds) - 1
    table = np.full(sets * SLOTS, _EMPTY, np.uint32)
    owner = np.repeat(np.arange(sets, dtype=np.int64), np.diff(bounds))
    seed = mix(elements)
    slot = (seed % np.uint64(SLOTS)).astype(np.int64)
    stride = (1 + (seed >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64)
    for step in range(SLOTS):
        offer = (mix(seed + np.uint64(step + 1)) >> np.uint64(64 - _FRACTION_BITS)).astype(np.uint32)
        np.minimum.at(table, owner * SLOTS + slot, offer + np.uint32(step << _FRACTION_BITS))
        unfinished = table.reshape(sets, SLOTS).max(axis=1) >= np.uint32((step + 1) << _FRACTION_BITS)
        going = unfinished[owner]
        if not going.any():
            break
        if not going.all():
            owner, seed, slot, stride = owner[going], seed[going], slot[going], stride[going]
        slot = (slot + stride) % SLOTS
    return table.reshape(sets, SLOTS)


def band_keys(table: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of ``BAND_ROWS`` slots; equal bands have equal keys."""
    slots = table[:, :BANDS * BAND_ROWS].reshape(len(table), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), slots.shape[:2])
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + slots[:, :, row])
    return keys
