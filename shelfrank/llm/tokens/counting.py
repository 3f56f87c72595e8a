"""Count tokens by processing chunks in lockstep and combining the results with a parallel prefix scan.

Each chunk has a state map from its entry state to its exit state and emitted token count. All states converge at the
chunk's first restart point, so the map does not need an entry per state. It stores the span before that point (the
head), which is processed once the entry state is known, plus one final state and count for the remainder. State maps
are closed under composition, even for chunks with no restart point, such as a long run of the same letter.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfrank.llm.batches import (
    code_points,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)
from shelfrank.llm.columns import with_struct_fields
from shelfrank.llm.tokens.transducer import START_STATE, Transducer
from shelfrank.llm.tokens.vocabulary import Vocabulary

CHUNK_CHARACTERS = 128

_STATE_MAP_DTYPE = np.dtype(
    [
        ("start", "i8"),
        ("head_end", "i8"),
        ("restarts", "?"),
        ("state", "i8"),
        ("tokens", "i8"),
    ]
)


def prefix_scan(
    items: np.ndarray, compose: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute an inclusive prefix scan in O(log n) vectorized calls to ``compose`` (Ladner and Fischer, 1980)."""
    scanned = items.copy()
    if len(items) > 1:
        scanned[1::2] = prefix_scan(compose(items[:-1:2], items[1::2]), compose)
        scanned[2::2] = compose(scanned[1:-1:2], items[2::2])
    return scanned


@dataclass(frozen=True)
class _SymbolBuffer:
    """Concatenated texts encoded as transducer input symbols."""

    transducer: Transducer
    symbols: np.ndarray

    def state_maps(self, starts: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Build the state map for each chunk. A chunk ends where the next one starts."""
        is_restart = np.ones(len(self.symbols) + 1, bool)
        is_restart[1:-1] = self.transducer.restarts_between(
            self.symbols[:-1], self.symbols[1:]
        )
        is_restart[text_offsets] = True
        restarts = np.flatnonzero(is_restart)
        ends = np.append(starts[1:], len(self.symbols))
        maps = np.empty(len(starts), _STATE_MAP_DTYPE)
        maps["start"], maps["head_end"] = starts, np.minimum(
            restarts[np.searchsorted(restarts, starts)], ends
        )
        maps["restarts"], initial_states = maps["head_end"] < ends, np.full(
            len(starts), START_STATE
        )
        maps["state"], maps["tokens"] = self.transducer.run(
            self.symbols, maps["head_end"], ends, initial_states
        )
        return maps

    def compose(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compose the state maps of adjacent spans. A left span with no restart point only extends the head."""
        composed = right.copy()
        has_restart = left["restarts"]
        composed["start"] = left["start"]
        left = left[has_restart]
        right = right[has_restart]
        states, tokens = self.transducer.run(
            self.symbols, right["start"], right["head_end"], left["state"]
        )
        left["tokens"] += tokens + np.where(
            right["restarts"], self.transducer.pending(states) + right["tokens"], 0
        )
        left["state"] = np.where(right["restarts"], right["state"], states)
        composed[has_restart] = left
        return composed


def token_counts(
    transducer: Transducer, texts: pa.Array, chunk_size: int = CHUNK_CHARACTERS
) -> np.ndarray:
    """Return the token count of each text. Requires at least one text."""
    transducer.trim()
    characters = code_points(pc.binary_join_element_wise("", texts, " "))
    buffer = _SymbolBuffer(transducer, transducer.symbols(characters.values))
    num_chunks = -(-characters.sizes // chunk_size)
    starts = np.repeat(
        characters.offsets[:-1], num_chunks
    ) + chunk_size * concat_ranges(np.zeros_like(num_chunks), num_chunks)
    text_end_maps = prefix_scan(
        buffer.state_maps(starts, characters.offsets), buffer.compose
    )[sizes_to_offsets(num_chunks)[1:] - 1]
    counts = np.diff(
        text_end_maps["tokens"] + transducer.pending(text_end_maps["state"]), prepend=0
    )
    # SentencePiece adds no leading space to an empty text, so its count is 0.
    return np.where(characters.sizes > 1, counts, 0)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (SentencePiece BPE token count) for each full ``text``.

    BOS and EOS tokens are not counted, and special-token strings are treated as plain text. Both counts are 0 for null
    or empty text, invalid UTF-8 counts as replacement characters, and duplicate rows get the same counts. The model
    file is read on the driver. Result columns overwrite input columns of the same name; empty input gives empty output.
    """
    transducer = Transducer(Vocabulary.load(model_path))

    def count_batch(texts: pa.Array) -> pa.StructArray:
        return struct_array(
            n_bytes=pc.binary_length(texts).cast(pa.int64()),
            n_tokens=token_counts(transducer, texts),
        )

    return with_struct_fields(
        docs, map_texts(count_batch, "text", "n_bytes long, n_tokens long")
    )
