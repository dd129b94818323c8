"""Vectorised word spans and rolling hashes over the UTF-8 bytes of a text.

Everything works on one text at a time inside a Spark task and in blocks, so
memory stays within a small multiple of the block size plus the positions of
the words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SEED = 20240607


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for one block."""
    up = np.full(BLOCK_BYTES + 1, _BASE, dtype=np.uint64)
    down = np.full(BLOCK_BYTES + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random 64-bit value for each byte value."""
    return np.random.default_rng(_SEED).integers(1, 1 << 64, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(raw: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of bytes that ``in_word`` marks."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = in_word[raw]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def _long_hash(span: np.ndarray) -> np.uint64:
    """The hash that ``span_hashes`` would give a span of more than one block."""
    up, letters, total = _powers()[0], _letters(), 0
    for at in range(0, len(span), BLOCK_BYTES):
        piece = span[at:at + BLOCK_BYTES]
        total += int((letters[piece] * up[:len(piece)]).sum()) * pow(_BASE, at, 1 << 64)
    return mix(np.array([(total + len(span)) % (1 << 64)], dtype=np.uint64))[0]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``raw[start:end]`` for spans in ascending order.

    Equal bytes give equal hashes wherever they stand.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    up, down = _powers()
    letters, done = _letters(), 0
    while done < len(starts):
        base = int(starts[done])
        if ends[done] - base > BLOCK_BYTES:
            out[done] = _long_hash(raw[base:int(ends[done])])
            done += 1
            continue
        last = max(done + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        piece = raw[base:min(int(ends[last - 1]), base + BLOCK_BYTES)]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(letters[piece] * up[:len(piece)], out=sums[1:])
        a = starts[done:last] - base
        b = np.minimum(ends[done:last] - base, len(piece))
        lengths = (ends[done:last] - starts[done:last]).astype(np.uint64)
        out[done:last] = mix((sums[b] - sums[a]) * down[a] + lengths)
        done = last
    return out


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive word hashes."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total = mix(total + words[k:k + n])
    return total


def rolling_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive bytes of at most one block."""
    up, down = _powers()
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_letters()[raw] * up[:len(raw)], out=sums[1:])
    spread = (sums[width:] - sums[:-width]) * down[:max(0, len(raw) - width + 1)]
    return (spread ^ (spread >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
