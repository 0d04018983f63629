"""64-bit hashes of words, word shingles and byte strings, vectorised with numpy.

Texts are handled as UTF-8 bytes.  Every hash is finished with a bit mixer;
two given different strings collide with a probability of about 2**-64.  All
functions are pure: equal content gives equal hashes in every task and run.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np

SHINGLE_WORDS = 5

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_IS_WORD = bytes(0 if c == 0x20 or 0x09 <= c <= 0x0D else 1 for c in range(256))
_BLOCK = 1 << 22
_ROUNDS = 64  # of eight bytes each; a longer string's rest is hashed in one go
_KEEP = np.array([2 ** (8 * k) - 1 for k in range(9)], np.uint64)  # masks for the first k bytes
_PLACE = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Finish a hash: every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def string_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each given string ``data[start:start + length]``, of all strings together eight bytes at a time."""
    padded = data + bytes(8)
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
    h = lengths.astype(np.uint64) * _PLACE[60]
    todo, at, left = None, starts, lengths
    for _ in range(_ROUNDS):
        if not len(at):
            break
        part = eight[at] & _KEEP[np.minimum(left, 8)]
        if todo is None:
            h = mix(h ^ part)
        else:
            h[todo] = mix(h[todo] * _PLACE[61] ^ part)
        more = np.flatnonzero(left > 8)
        todo = more if todo is None else todo[more]
        at, left = at[more] + 8, left[more] - 8
    if len(at):
        rest = b"".join(blake2b(data[a:a + n], digest_size=8).digest() for a, n in zip(at.tolist(), left.tolist(), strict=True))
        h[todo] = mix(h[todo] * _PLACE[61] ^ np.frombuffer(rest, "<u8"))
    return h


def _block_words(data: bytes) -> np.ndarray:
    word = np.frombuffer(b"\0" + data.translate(_IS_WORD) + b"\0", np.int8)
    edges = np.flatnonzero(word[1:] != word[:-1])
    return string_hashes(data.translate(_LOWER), edges[::2], edges[1::2] - edges[::2])


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word (a run of bytes without ASCII white space), A-Z lower-cased, in text order.

    Long texts are worked in blocks that end at white space, so memory stays bounded.
    """
    if len(data) <= _BLOCK:
        return _block_words(data)
    parts, at = [], 0
    while at < len(data):
        end = _SPACE.search(data, min(at + _BLOCK, len(data)))
        end = end.start() if end else len(data)
        parts.append(_block_words(data[at:end]))
        at = end
    return np.concatenate(parts)


def has_words(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Whether each piece of ``data``, from one of the ascending ``starts`` to the next, holds more than ASCII white space."""
    return np.logical_or.reduceat(np.frombuffer(data.translate(_IS_WORD), bool), starts)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; a plain sort is much faster here than ``numpy.unique``."""
    values = np.sort(values)
    if len(values) > 1:
        values = values[np.r_[True, values[1:] != values[:-1]]]
    return values


def sequence_hashes(items: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` neighbours in ``items`` (hashes); shorter input counts as one run."""
    if not len(items):
        return items
    k = min(k, len(items))
    h = np.full(len(items) - k + 1, k, np.uint64)
    for j in range(k):
        h += items[j:len(items) - k + 1 + j] * _PLACE[j]
    return mix(h)


def shingle_set(data: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of all shingles of ``words`` words.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    return distinct(sequence_hashes(word_hashes(data), words))


def signed(value: int) -> int:
    """An unsigned 64-bit number as the signed one with the same bits."""
    return value - 2**64 if value >= 2**63 else value


def set_digest(hashes: np.ndarray) -> tuple[int, int]:
    """A 128-bit digest of a set of hashes as two signed 64-bit numbers, whatever the order."""
    return (signed(int((hashes * _PLACE[62] ^ hashes >> np.uint64(29)).sum(dtype=np.uint64))),
            signed(int(mix(hashes ^ _PLACE[63]).sum(dtype=np.uint64))))
