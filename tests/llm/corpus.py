"""Small synthetic corpora for testing the text operators."""

import re
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

SYLLABLES = {
    "en": "th er ing wh ed ly sh ea ou nt".split(),
    "de": "sch ung ei ch ie tz ä keit en pf".split(),
    "nl": "ij aa oo cht sch ui en ge lijk ee".split(),
    "fr": "eau é oi que ment è ou aux ç ier".split(),
    "es": "ción ñ rr ll os as ado í ez ue".split(),
    "ru": "ст но ов ы ж ени ть ая ш ко".split(),
}

# Names of the operators' output and intermediate columns, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row result words hashes size count rank ticket row_id digest score kept fingerprint shard host page shape unit "
    "matches leaks prediction n_tokens Payload _digest a.b odd`name"
).split()


def prose(seed: int, length: int = 80, lang: str = "en") -> str:
    """Generate ``length`` synthetic words, grouped into sentences."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, length, 11)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "12 34 !!",
    "a b c\x1fd\x85e \0 É😀𠀀́ �",
    "line\r\nline\r\nline\n\n \nline\n",
    "x" * 30_000,
    prose(0, 20_000),
]


def make_documents(
    texts: Iterable[str | None], start: int = 0, lang: str = "en", source: str = "web"
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, start)]


def make_edge_case_documents() -> list[tuple]:
    """Return rows with edge-case texts, nulls in every column, a duplicate row and a duplicate ID."""
    duplicate_row = (-7, prose(1), "en", "web")
    return [
        *make_documents(EDGE_CASE_TEXTS, start=2**40),
        (None, None, None, None),
        (None, prose(2), "en", "web"),
        (-1, prose(3), None, "web"),
        (-2, prose(4), "en", None),
        (-2, prose(5), "en", ""),
        duplicate_row,
        duplicate_row,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_preserves_columns(
    result_df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged, except those in ``replaced``."""
    table = result_df.toArrow()
    assert len(table) > 0 and len(set(table.column_names)) == len(table.column_names)
    for name in CONFLICTING_COLUMN_NAMES:
        assert (table[name].to_pylist() == ["mine"] * len(table)) == (
            name not in replaced
        ), name


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
