"""SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

SEED = 42
#: Shingles whose bits are counted at once; bounds the memory of very long texts.
BLOCK = 1 << 16


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """XXH64 of every space-joined run of ``length`` words of the lower-cased text.

    Only A-Z are lower-cased and only ASCII white space parts words. A text with fewer words
    has one shingle, the whole sequence; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) <= length:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length)), strict=False))
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    return np.fromiter(digests, np.uint64, len(words) - length + 1)


def simhash(text: bytes, length: int) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingle hashes."""
    hashes = shingle_hashes(text, length)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        octets = hashes[start : start + BLOCK, None].view(np.uint8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])
