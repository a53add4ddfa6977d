"""Encode texts as arrays of symbols (bytes, normalized code points or word hashes) and hash their n-grams."""

import unicodedata
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from plumbline.kernels.arrays import running

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15

FILLER = 0
SPACE = ord(" ")
_FILLER_CHARACTER = chr(0xFFFF)


def byte_symbols(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets: each text's start, then the end of the last."""
    return np.frombuffer(b"".join(texts), np.uint8), running(
        np.fromiter(map(len, texts), np.int64)
    )


def word_symbols(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``byte_symbols``, but with one hash per word. Words are split on ASCII whitespace."""
    hashes = [word_hashes(text.split()) for text in texts]
    return np.concatenate(hashes), running(np.fromiter(map(len, hashes), np.int64))


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def normalize_to_code_points(texts: Sequence[bytes], gap: int) -> np.ndarray:
    """Convert UTF-8 texts to lowercase code points, collapsing each run of non-alphanumeric characters to one space.

    Each text is surrounded by spaces, with ``gap`` copies of ``FILLER`` as padding before, between and after the texts.
    """
    decoded = [
        text.decode(errors="replace").replace(_FILLER_CHARACTER, " ") for text in texts
    ]
    joined = f" {_FILLER_CHARACTER * gap} ".join(["", *decoded, ""])[1:-1]
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = SPACE
    for code_point in np.flatnonzero(lookup).tolist():
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    lookup[ord(_FILLER_CHARACTER)] = FILLER
    normalized = lookup[code_points]
    is_non_space = normalized != SPACE
    return normalized[is_non_space | np.roll(is_non_space, 1)]


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each n-gram of ``length`` symbols by doubling. The high bits mix best."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, width = symbols, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(MULTIPLIER, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(MULTIPLIER) + symbols[width:]
            width += 1
    return hashes * np.uint64(MULTIPLIER)
