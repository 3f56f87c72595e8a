"""Character n-gram frequency features for language identification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.batches import Ragged, code_points
from shelfrank.llm.terms import normalize_characters

FEATURE_BITS = 13
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _letters(texts: pa.Array) -> Ragged:
    """Return each text's lowercase letters as code points, with a single 0 delimiter before and after every word."""
    characters = code_points(pc.binary_join_element_wise("", texts, "", " "))
    normalized = normalize_characters(characters.values, digits=False)
    keep_mask = normalized != 0
    keep_mask[1:] |= normalized[:-1] != 0
    keep_mask[characters.offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    return Ragged(normalized[positions], np.searchsorted(positions, characters.offsets))


def compute_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return one unit vector per text: the square roots of its hashed character n-grams' relative frequencies.

    Digits, punctuation and case are ignored. Texts without letters get a zero vector.
    """
    letters = _letters(texts)
    row_starts = letters.owners << FEATURE_BITS
    num_buckets = len(texts) * NUM_FEATURES
    counts = np.zeros(num_buckets, np.float32)
    hashes = np.zeros(len(letters.values) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] + letters.values[offset:] + np.uint32(1)
        ) * _HASH_MULTIPLIER
        buckets = row_starts[offset:] + (hashes >> np.uint32(32 - FEATURE_BITS))
        buckets[row_starts[offset:] != row_starts[: len(buckets)]] = num_buckets
        counts += np.bincount(buckets, minlength=num_buckets + 1)[:num_buckets]
    counts = counts.reshape(len(texts), NUM_FEATURES)
    counts[letters.sizes == 1] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
