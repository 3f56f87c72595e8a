"""A SentencePiece BPE vocabulary and the adjacency constraints between its pieces.

BPE repeatedly merges the best-ranked adjacent pair (leftmost on ties) until no pair forms a piece. A sequence of
pieces is a valid BPE encoding if and only if every adjacent pair is itself a valid encoding (Berglund and
van der Merwe, 2023). This local property is what makes the tokenizer finite-state.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from shelfrank.llm.batches import Ragged, sizes_to_offsets, concat_ranges

# SentencePiece replaces spaces with this character and prepends one to every text.
SPACE_MARKER = "\u2581"

_NO_MERGE_RANK = 1 << 30


def _merge_stages(
    piece: str, ranks: Mapping[str, int]
) -> Iterator[tuple[str, str, int, int]]:
    """Run BPE on ``piece``, yielding (first part, last part, max rank merged so far, next rank) at each stage."""
    parts, max_rank = list(piece), -1
    while True:
        pair_ranks = [
            ranks.get(left + right, _NO_MERGE_RANK) for left, right in pairwise(parts)
        ]
        next_rank = min(pair_ranks, default=_NO_MERGE_RANK)
        yield parts[0], parts[-1], max_rank, next_rank
        if next_rank == _NO_MERGE_RANK:
            return
        index = pair_ranks.index(next_rank)
        max_rank = max(max_rank, next_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


def _group_by_first_column(rows: list[tuple[int, ...]], num_groups: int) -> Ragged:
    """Group rows by their first column into a ragged array of the remaining columns."""
    table = np.array(sorted(rows), np.int32)
    return Ragged(
        table[:, 1:].copy(),
        sizes_to_offsets(np.bincount(table[:, 0], minlength=num_groups)),
    )


def _gather_rows(table: Ragged, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gather all rows for ``keys``. Return each row's index into ``keys`` and the rows transposed into columns."""
    counts = table.offsets[keys + 1] - table.offsets[keys]
    rows = table.values.take(concat_ranges(table.offsets[keys], counts), axis=0)
    return np.repeat(np.arange(len(keys)), counts), rows.T


class Vocabulary:
    """The ``pieces`` that BPE can produce, sorted so that pieces sharing a prefix are contiguous."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        stages = {piece: list(_merge_stages(piece, ranks)) for piece in ranks}
        self.pieces = sorted(
            piece for piece in ranks if len(stages[piece]) == len(piece)
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        suffixes, prefixes, merges = [], [], []
        for piece, piece_id in piece_ids.items():
            for first, last, max_rank, next_rank in stages[piece]:
                suffixes.append((piece_id, piece_ids[last], max_rank, next_rank))
                prefixes.append((piece_ids[first], piece_id, max_rank, next_rank))
            splits = ((piece[:index], piece[index:]) for index in range(1, len(piece)))
            merges += [
                (piece_ids[a], piece_ids[b], ranks[piece])
                for a, b in splits
                if a in piece_ids and b in piece_ids
            ]
        self._endings, self._openings, self._joins = (
            _group_by_first_column(rows, len(piece_ids))
            for rows in (suffixes, prefixes, merges)
        )

    @classmethod
    def load(cls, model_path: str) -> "Vocabulary":
        """Load and validate a model file. It must be a BPE model with byte fallback and identity normalization."""
        model = SentencePieceProcessor(model_file=model_path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            token_id
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(token_id): model.get_score(token_id)
            for token_id in normal_ids
        }
        probe = " A\u00a0\ufb01  b\t\n"
        requirements = {
            "rank its merges as BPE does": all(
                score.is_integer() for score in scores.values()
            ),
            "have no user-defined symbols": sum(score == 0 for score in scores.values())
            <= 1,
            "have each character of a piece as a piece": set("".join(scores))
            <= scores.keys(),
            "fall back to bytes": model.is_byte(model.piece_to_id("<0x00>")),
            "leave texts as they are": model.normalize(probe)
            == f" {probe}".replace(" ", SPACE_MARKER),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model in {model_path} must {' and '.join(unmet)}")
        return cls({piece: int(-score) for piece, score in scores.items()})

    def prefix_spans(self) -> dict[str, tuple[int, int]]:
        """Map each prefix to the ID of the first piece that starts with it and the number of such pieces."""
        ids_by_prefix = defaultdict(list)
        for piece_id, piece in enumerate(self.pieces):
            for length in range(len(piece) + 1):
                ids_by_prefix[piece[:length]].append(piece_id)
        return {
            prefix: (piece_ids[0], len(piece_ids))
            for prefix, piece_ids in ids_by_prefix.items()
        }

    def followers(self, piece_id: int) -> int:
        """Return a bitmask of the pieces that can directly follow ``piece_id``.

        A pair is invalid if, at two merge stages that overlap in time, the parts at the boundary form a piece whose
        rank takes priority over the next merge on both sides.
        """
        suffix_ids, left_max_ranks, left_next_ranks = self._endings[piece_id].T
        stages, (prefix_ids, ranks) = _gather_rows(self._joins, suffix_ids)
        has_priority = ranks < left_next_ranks[stages]
        merge_indices, (right_ids, right_max_ranks, right_next_ranks) = _gather_rows(
            self._openings, prefix_ids[has_priority]
        )
        stages = stages[has_priority].take(merge_indices)
        ranks = ranks[has_priority].take(merge_indices)
        left_started = left_max_ranks.take(stages) <= np.maximum(
            right_max_ranks, right_next_ranks
        )
        left_still_active = right_max_ranks < np.maximum(
            left_max_ranks, left_next_ranks
        ).take(stages)
        allowed = np.ones(len(self.pieces), bool)
        allowed[
            right_ids[left_started & left_still_active & (ranks <= right_next_ranks)]
        ] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )
