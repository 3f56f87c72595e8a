"""Tokenize text for matching into lowercase alphanumeric terms, stored as 64-bit hashes with character offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.batches import Ragged, code_points

# Kana and Chinese characters are written without spaces, so each character is its own term.
_CJK_RANGE = (0x3040, 0x9FFF)

# An odd multiplier and its inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Terms:
    """Term hashes per text, with each term's character span ``[starts, ends)`` within its text."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def normalize_characters(characters: np.ndarray, digits: bool) -> np.ndarray:
    """Lowercase letters, keep digits if ``digits`` is set, and map all other code points to 0."""
    unique_code_points = np.flatnonzero(np.bincount(characters))
    unique_chars = pa.array(map(chr, unique_code_points), pa.string())
    keep_mask = (pc.utf8_is_alnum if digits else pc.utf8_is_alpha)(
        unique_chars
    ).to_numpy(zero_copy_only=False)
    lookup = np.zeros(unique_code_points.max(initial=0) + 1, np.uint32)
    lookup[unique_code_points] = (
        code_points(pc.utf8_lower(unique_chars)).values * keep_mask
    )
    return lookup.take(characters)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply an xorshift-multiply hash finalizer to uint64 values so that input differences affect all bits."""
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return mixed ^ (mixed >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def tokenize(texts: pa.Array) -> Terms:
    """Split texts into hashed terms. Case, punctuation and whitespace are not included in the hashes."""
    characters = code_points(texts)
    normalized = normalize_characters(characters.values, digits=True)
    in_term = normalized != 0
    is_joinable = in_term & (
        (normalized < _CJK_RANGE[0]) | (normalized > _CJK_RANGE[1])
    )
    continues_term = np.zeros(len(normalized) + 1, bool)
    continues_term[1:-1] = is_joinable[1:] & is_joinable[:-1]
    continues_term[characters.offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:]) + 1
    # Polynomial hash over buffer positions. Dividing by the power at the term's start makes it position-independent.
    sums = np.add.reduceat(normalized * _powers(_HASH_BASE, len(normalized)), starts)
    hashes = mix_bits(sums * _powers(_HASH_BASE_INVERSE, len(normalized))[starts]).view(
        np.int64
    )
    terms = Ragged(hashes, np.searchsorted(starts, characters.offsets))
    text_starts = np.repeat(characters.offsets[:-1], terms.sizes)
    return Terms(terms, starts - text_starts, ends - text_starts)


def hash_ngrams(terms: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` consecutive terms."""
    num_ngrams = max(0, len(terms) - length + 1)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(length):
        hashes = hashes * np.uint64(_HASH_BASE) + terms[
            offset : offset + num_ngrams
        ].view(np.uint64)
    return hashes.view(np.int64)
