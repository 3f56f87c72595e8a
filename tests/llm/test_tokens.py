"""Tests for token counting against SentencePiece and a naive byte-pair encoding (BPE) reference."""

import os
from itertools import accumulate, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfrank.llm import queries
from shelfrank.llm.tokens import count_tokens
from shelfrank.llm.tokens.counting import prefix_scan, token_counts
from shelfrank.llm.tokens.transducer import Transducer
from shelfrank.llm.tokens.vocabulary import SPACE_MARKER, Vocabulary
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_preserves_columns,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def transducer(model_path):
    return Transducer(Vocabulary.load(model_path))


def compute_reference_token_count(text, ranks):
    tokens = list(f" {text}".replace(" ", SPACE_MARKER)) if text else []
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(tokens))
        if a + b in ranks
    ]:
        _, index = min(merges)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return len(tokens)


@pytest.mark.parametrize("length", range(12))
def test_prefix_scan_matches_sequential_accumulation(length):
    letters = np.array(list("abcdefghijkl"[:length]), object)
    assert prefix_scan(letters, np.add).tolist() == list(accumulate(letters))


@pytest.mark.parametrize("chunk_characters", [1, 7, 128])
def test_counts_match_sentencepiece_across_chunk_sizes(
    library, transducer, chunk_characters
):
    rng = Random(chunk_characters)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(250)]
    texts += [
        "".join(rng.choices("ae -=*\n\0▁é😀𠀀͸", k=rng.randrange(60)))
        for _ in range(150)
    ]
    texts += [
        pattern * count
        for pattern in (" ", "a", "-", "ab", "the")
        for count in (*range(36), 1_001)
    ]
    texts += ["<s>x</s><unk>", "<0x41>"]
    counts = token_counts(transducer, pa.array(texts), chunk_characters)
    assert counts.tolist() == [len(tokens) for tokens in library.encode(texts)]


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_reference_for_random_merge_ranks_with_ties(
    seed, monkeypatch
):
    monkeypatch.setattr("shelfrank.llm.tokens.transducer._MAX_STATES", 10)
    rng, alphabet = Random(seed), f"ab{SPACE_MARKER}"
    merged_pieces = [
        "".join(piece)
        for length in range(2, 6)
        for piece in product(alphabet, repeat=length)
    ]
    ranks = {
        piece: rng.randrange(15)
        for piece in [*alphabet, *merged_pieces]
        if len(piece) == 1 or rng.random() < 0.6
    }
    compiled = Transducer(Vocabulary(ranks))
    for _ in range(2):
        texts = ["".join(rng.choices("aab ", k=rng.randrange(40))) for _ in range(60)]
        assert token_counts(compiled, pa.array(texts), 5).tolist() == [
            compute_reference_token_count(text, ranks) for text in texts
        ]


def test_token_count_job_matches_sentencepiece_on_sample_documents(
    spark, sample_tables, library
):
    docs = collect_rows(
        queries.read_table(spark, sample_tables, "documents").select("doc_id", "text")
    )
    counts = [
        (doc_id, len(text.encode()), len(library.encode(text))) for doc_id, text in docs
    ]
    assert_rows_equal(
        queries.token_counts(spark, sample_tables),
        [(*row, row[2] > 4096) for row in counts],
    )


def test_handles_edge_case_rows_invalid_utf8_and_empty_input(
    frame, model_path, library
):
    rows = make_edge_case_documents()
    # Synthetic document with deliberately invalid UTF-8.
    malformed = frame([(0, "", "en", "web")], DOCUMENTS_SCHEMA).withColumn(
        "text", F.lit(b"a\xff").cast("string")
    )
    result = count_tokens(
        with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA).union(malformed)),
        model_path,
    )
    texts = [*((doc_id, text or "") for doc_id, text, *_ in rows), (0, "a�")]
    expected = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    ]
    assert_rows_equal(result.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert_preserves_columns(result, replaced=["n_tokens"])
    assert_rows_equal(count_tokens(frame([], DOCUMENTS_SCHEMA), model_path), [])
