"""Elias-Fano coding of rising integer sequences, read in place from a buffer.

A value's upper bits are written in unary over all values, its lower bits
side by side: about 2 + log2(largest / length) bits a value. All operations
take and return whole numpy arrays.
"""

from __future__ import annotations

import json

import numpy as np

ALIGN = 8


def pack(arrays: dict[str, np.ndarray], **facts: int) -> bytes:
    """Named arrays as one block of bytes that `unpack` reads without copying."""
    head, at = {"facts": facts, "arrays": {}}, 0
    for name, a in arrays.items():
        head["arrays"][name] = [a.dtype.str, len(a), at]
        at += -(-a.nbytes // ALIGN) * ALIGN
    first = json.dumps(head).encode()
    first += b" " * (-len(first) % ALIGN)
    parts = [len(first).to_bytes(ALIGN, "little"), first]
    for a in arrays.values():
        parts += [a.tobytes(), bytes(-a.nbytes % ALIGN)]
    return b"".join(parts)


def unpack(buffer) -> tuple[dict[str, np.ndarray], dict[str, int]]:
    """The arrays, as views into the buffer, and the facts."""
    start = ALIGN + int.from_bytes(buffer[:ALIGN], "little")
    head = json.loads(bytes(buffer[ALIGN:start]))
    return {n: np.frombuffer(buffer, kind, length, start + at) for n, (kind, length, at) in head["arrays"].items()}, head["facts"]


def _places(bits: np.ndarray, kind: type) -> np.ndarray:
    """For each set bit the number of clear ones before it."""
    found = np.flatnonzero(bits).astype(kind)
    return found - np.arange(len(found), dtype=kind)


def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """The arrays that hold a sequence of unsigned integers that never falls."""
    values = values.astype(np.uint64)
    n = len(values)
    largest = int(values[-1]) if n else 0
    low = max(0, (largest // max(n, 1)).bit_length() - 1)
    upper = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    high = np.zeros((int(upper[-1]) if n else 0) // 8 + 1, np.uint8)
    np.bitwise_or.at(high, upper >> 3, (1 << (upper & 7)).astype(np.uint8))
    lows = np.zeros((n * low + 7) // 8 + 9, np.uint8)
    if low:
        for at in range(0, n, 1 << 16):  # 2**16 values fill whole bytes
            part = np.unpackbits(values[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low]
            bits = np.packbits(part.ravel(), bitorder="little")
            lows[at * low // 8 : at * low // 8 + len(bits)] = bits
    return {f"{name}.high": high, f"{name}.low": lows, f"{name}.shape": np.array([n, low], np.int64)}


class Sequence:
    """A coded sequence inside a buffer."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.high, self.low = arrays[f"{name}.high"], arrays[f"{name}.low"]
        self.n, self.bits = (int(x) for x in arrays[f"{name}.shape"])
        # Each value's upper bits, and how many values come before each clear bit, so that no search is needed.
        bits = np.unpackbits(self.high, bitorder="little").view(bool)
        kind = np.int32 if len(bits) < 1 << 31 else np.int64
        self.upper = _places(bits, kind)
        self.before = _places(~bits, kind)
        # Eight bytes from every byte on.
        self.eight = np.ndarray(len(self.low) - 7, "<u8", self.low, strides=(1,))

    def _lows(self, i: np.ndarray) -> np.ndarray:
        at = i * self.bits
        if not self.bits:
            return np.zeros(len(i), np.uint64)
        byte, shift = at >> 3, (at & 7).astype(np.uint64)
        out = self.eight[byte] >> shift
        if self.bits > 57:
            ninth = self.low[byte + 8].astype(np.uint64)
            out |= np.where(shift > 0, ninth << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        return out & np.uint64((1 << self.bits) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The values at the places i."""
        return (self.upper[i].astype(np.uint64) << np.uint64(self.bits)) | self._lows(i)

    def _before(self, upper: np.ndarray) -> np.ndarray:
        """How many values have smaller upper bits than `upper`."""
        last = len(self.before)
        if not last:
            return np.where(upper <= 0, 0, self.n)
        k = np.clip(upper - 1, 0, last - 1)  # the clear bit that ends the bucket before
        return np.where(upper <= 0, 0, np.where(upper > last, self.n, self.before[k]))

    def successor(self, x: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The first place in [start, end) whose value is at least x, else end.

        The upper bits lead to one bucket; the search goes on among its values.
        """
        upper = np.minimum(x >> np.uint64(self.bits), np.uint64(1 << 62)).astype(np.int64)
        lo = np.clip(self._before(upper), start, end)
        hi = np.clip(self._before(upper + 1), start, end)
        open_ = np.flatnonzero(lo < hi)
        while len(open_):
            middle = (lo[open_] + hi[open_]) >> 1
            less = self[middle] < x[open_]
            lo[open_[less]] = middle[less] + 1
            hi[open_[~less]] = middle[~less]
            open_ = open_[lo[open_] < hi[open_]]
        return lo
