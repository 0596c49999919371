"""Range asymmetric numeral coding of symbol blocks with numpy.

A block is coded by many interleaved coders: symbol i belongs to coder
i mod lanes, so one row of symbols is coded in one vector step.  All blocks use
the same frequency table and none depends on another.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 1024
CHECKPOINT_ROWS = 64
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass(frozen=True)
class Table:
    """Frequencies that add up to 2**SCALE_BITS, with what coding derives from them."""
    frequency: np.ndarray
    start: np.ndarray
    symbol_at: np.ndarray

    @staticmethod
    def of(frequency: np.ndarray) -> "Table":
        f = frequency.astype(np.uint64)
        return Table(f, np.cumsum(f) - f, np.repeat(np.arange(len(f), dtype=np.uint32), f.astype(np.int64)))


def scaled(counts: np.ndarray) -> np.ndarray:
    """Round counts to frequencies that add up to 2**SCALE_BITS, at least 1 for each symbol that occurs."""
    total, size = int(counts.sum()), 1 << SCALE_BITS
    if np.count_nonzero(counts) > size:
        raise ValueError(f"more than {size} different symbols")
    if not total:
        return np.zeros(len(counts), np.int64)
    frequency = np.where(counts > 0, np.maximum(np.floor(counts / total * size), 1), 0).astype(np.int64)
    order, over = np.argsort(-frequency, kind="stable"), int(frequency.sum()) - size
    for symbol in order:  # the most frequent symbols notice a change least
        if over == 0:
            break
        change = min(over, int(frequency[symbol]) - 1 - (int(frequency[symbol]) - 1) // 2) if over > 0 else over
        frequency[symbol] -= change
        over -= change
    return frequency


def encode(symbols: np.ndarray, table: Table, lanes: int = LANES, every: int = CHECKPOINT_ROWS) -> tuple[bytes, bytes, list[int]]:
    """Code a block: (words, checkpoint states, word offset of each checkpoint).

    A checkpoint lies before every ``every``-th row of ``lanes`` symbols, the first before row 0.
    """
    state = np.full(lanes, _LOW, np.uint64)
    frequency, start = table.frequency[symbols], table.start[symbols]
    words, states, written, total = [], [], [], 0
    shift, limit = np.uint64(SCALE_BITS), np.uint64(63 - SCALE_BITS)
    for row in range((len(symbols) - 1) // lanes, -1, -1):
        f, c = frequency[row * lanes:(row + 1) * lanes], start[row * lanes:(row + 1) * lanes]
        x = state[:len(f)]
        full = x >= (f << limit)
        if full.any():
            out = x[full]
            words.append(out.astype(np.uint32))
            total += len(out)
            x[full] = out >> _WORD
        times, rest = np.divmod(x, f)
        x[:] = (times << shift) + rest + c
        if row % every == 0:
            states.append(state.astype("<u8").tobytes())
            written.append(total)
    return (np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b"", b"".join(states[::-1]), [total - w for w in written[::-1]])


def decode(words: bytes, states: bytes, offsets: list[int], length: int, table: Table, first: int = 0, last: int | None = None,
           lanes: int = LANES, every: int = CHECKPOINT_ROWS) -> np.ndarray:
    """Symbols ``first`` to ``last`` (exclusive) of a block of ``length``, started from the checkpoint before them."""
    last = length if last is None else min(last, length)
    if first >= last:
        return np.empty(0, np.uint32)
    point = first // lanes // every
    state = np.frombuffer(states, "<u8")[point * lanes:(point + 1) * lanes].astype(np.uint64)
    stream, at = np.frombuffer(words, "<u4"), offsets[point]
    begin, end = point * every * lanes, min(-(-last // lanes) * lanes, length)
    out = np.empty(end - begin, np.uint32)
    shift, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    for row in range(0, end - begin, lanes):
        x = state[:min(lanes, end - begin - row)]
        slot = x & mask
        symbol = table.symbol_at[slot]
        out[row:row + len(x)] = symbol
        x[:] = table.frequency[symbol] * (x >> shift) + slot - table.start[symbol]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | stream[at:at + len(low)]
        at += len(low)
    return out[first - begin:last - begin]
