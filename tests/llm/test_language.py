"""Test language identification accuracy on held-out data, and the SVMs against their optimality conditions."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import queries
from shelfrank.llm.batches import Ragged
from shelfrank.llm.language import (
    LanguageSettings,
    identify_languages,
    keep_identified_documents,
    train_language_model,
)
from shelfrank.llm.language.features import compute_ngram_profiles
from shelfrank.llm.language.machines import fit_linear_svm
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_documents,
    assert_preserves_columns,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def make_multilingual_documents(seeds, length):
    return [
        (seed, prose(seed, length, lang), lang, "web")
        for lang in SYLLABLES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(frame):
    rows = make_multilingual_documents(range(150), 40) + make_edge_case_documents()
    return train_language_model(
        with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA)),
        LanguageSettings(examples_per_class=60),
    )


def test_groups_by_family_and_distinguishes_related_languages(frame, model):
    languages_by_family = {
        family: classifier.classes for family, classifier in model.languages.items()
    }
    assert languages_by_family == {
        "germanic": ("de", "en", "nl"),
        "romance": ("es", "fr"),
        "slavic": ("ru",),
    }
    predictions = identify_languages(
        frame(make_multilingual_documents(range(200, 250), 12), DOCUMENTS_SCHEMA), model
    )
    assert_rows_equal(predictions.filter("lang_pred != lang OR score < 0.5"), [])


def test_texts_without_letters_are_undetermined_and_dropped(frame, model):
    rows = make_edge_case_documents()
    docs = with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA))
    predictions = identify_languages(docs, model)
    assert predictions.count() == len(rows)
    for text, language, score in collect_rows(
        predictions.select("text", "lang_pred", "score")
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )
    assert_preserves_columns(predictions, replaced=["score"])

    filtered_df = keep_identified_documents(docs, model, min_score=0)
    assert_rows_equal(
        filtered_df.select("text"),
        [row[1:2] for row in rows if any(map(str.isalpha, row[1] or ""))],
    )
    assert_preserves_columns(filtered_df)


def test_drops_unknown_scripts_and_unselected_languages(frame, model):
    greek = " ".join(
        chr(0x3B1 + n % 23) + chr(0x3B1 + n % 17) + chr(0x3B1 + n % 7)
        for n in range(400)
    )
    docs = frame(
        make_documents([prose(900), prose(900, lang="fr"), greek], lang="wrong"),
        DOCUMENTS_SCHEMA,
    )
    assert_rows_equal(
        keep_identified_documents(docs, model, min_score=0.7).select("doc_id"),
        [(0,), (1,)],
    )
    assert_rows_equal(
        keep_identified_documents(docs, model, 0.7, languages=["fr"]).select("doc_id"),
        [(1,)],
    )


@pytest.mark.parametrize(
    "learned", [["en"], ["en", "de"], ["en", "de", "fr", "es"]], ids="_".join
)
def test_keeps_only_languages_seen_in_training(frame, learned):
    train_rows = [
        row for row in make_multilingual_documents(range(60), 40) if row[2] in learned
    ]
    rows = make_multilingual_documents(range(200, 230), 60)
    rows.append(
        (
            300,
            f"{prose(1, 60, learned[0])} {prose(2, 15, learned[-1])}",
            learned[0],
            "web",
        )
    )
    filtered_df = keep_identified_documents(
        frame(rows, DOCUMENTS_SCHEMA),
        train_language_model(frame(train_rows, DOCUMENTS_SCHEMA)),
    )
    assert_rows_equal(filtered_df, [row for row in rows if row[2] in learned])


def test_handles_single_language_empty_training_set_and_empty_input(frame):
    docs = frame(make_documents([prose(1)], lang="xx-YY"), DOCUMENTS_SCHEMA)
    empty_df = frame([], DOCUMENTS_SCHEMA)
    for train_df, expected in ((docs, ("xx-YY", 1.0)), (empty_df, ("und", 0.0))):
        trained_model = train_language_model(train_df)
        assert_rows_equal(
            identify_languages(docs, trained_model).select("lang_pred", "score"),
            [expected],
        )
    assert_rows_equal(identify_languages(empty_df, trained_model), [])


def test_ngram_profile_ignores_adjacent_rows_case_and_punctuation():
    profiles = compute_ngram_profiles(
        pa.array(["before", "Été, 42 CHAUD!", "", "after"])
    )
    assert np.array_equal(
        profiles[1], compute_ngram_profiles(pa.array(["été chaud"]))[0]
    )
    assert not compute_ngram_profiles(pa.array([""])).any()


def test_svm_minimizes_loss_on_overlapping_classes():
    rng = np.random.default_rng(1)
    labels = np.tile([1, -1], 50)
    features = (rng.normal(size=(100, 6)) + labels[:, None] / 2) / 3
    offsets = np.arange(0, 601, 6)
    weights = fit_linear_svm(
        Ragged(np.tile(range(6), 100), offsets),
        Ragged(features.ravel(), offsets),
        labels,
        6,
        cost=1,
    )
    gradient = (
        weights
        - 2 * (np.maximum(0, 1 - labels * (features @ weights)) * labels) @ features
    )
    assert np.linalg.norm(gradient) < 0.01 * np.linalg.norm(2 * labels @ features)


def test_job_is_accurate_on_holdout_split(spark, sample_tables):
    labels = dict(
        collect_rows(
            queries.read_table(spark, sample_tables, "documents").select(
                "doc_id", "lang"
            )
        )
    )
    predictions = queries.predicted_languages(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
