"""What is measured on each text. Everything is a built-in expression on the document's own row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import text_or_empty, split_words

WINDOW_WORDS = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_LETTERS_AND_SPACES_PATTERN = r"[a-z\s\p{L}\p{M}]+"
_UPPERCASE_PATTERN = r"\p{Lu}"


def _drop_first(values: Column | str, first: int) -> Column:
    """The array without its ``first`` elements."""
    return F.slice(values, first + 1, F.size(values))


def _with_window_hashes(rows: DataFrame) -> DataFrame:
    """Add ``hashes``, one per window of words, by doubling the width of the hashed span."""
    rows = rows.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    width = 1
    while width < WINDOW_WORDS:
        doubled = F.zip_with(
            "hashes",
            _drop_first("hashes", width),
            lambda left, right: F.xxhash64(left, right),
        )
        rows = rows.withColumn("hashes", doubled)
        width = 2 * width
    return rows


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. Hashes only tell which texts have no repeat; the others compare their words."""

    def window(start: Column) -> Column:
        content = F.concat_ws(
            " ", *(F.col("words")[start + shift] for shift in range(WINDOW_WORDS))
        )
        return F.struct(content.alias("content"), start.alias("start"))

    def has_twin(current: Column, place: Column) -> Column:
        before, after = (F.get("windows", place + step)["content"] for step in (-1, 1))
        return (current["content"] == before) | (current["content"] == after)

    may_repeat = F.size(F.array_distinct("hashes")) < F.size("hashes")
    starts = F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS)
    windows = F.when(
        may_repeat & (F.size("words") > WINDOW_WORDS),
        F.sort_array(F.transform(starts, window)),
    )
    # Each repeated window adds the words before the next one starts, and the last one all of its words.
    added = F.zip_with(
        "starts",
        _drop_first("starts", 1),
        lambda start, later: F.least(later - start, F.lit(WINDOW_WORDS)),
    )
    return (
        _with_window_hashes(rows)
        .withColumn("windows", windows)
        .withColumn("starts", F.sort_array(F.filter("windows", has_twin)["start"]))
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(added, F.lit(0), lambda total, n: total + n), F.lit(0)
            ),
        )
    )


def compute_text_counts(docs: DataFrame, *carried: Column) -> DataFrame:
    """The ``carried`` columns and the counts that ``signals`` are made of, for every row."""
    split = docs.select(*carried, text_or_empty().alias("text")).withColumns(
        {
            "words": split_words(F.col("text")),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
            "non_letters": F.regexp_replace("text", _LETTERS_AND_SPACES_PATTERN, ""),
        }
    )
    echoes = F.zip_with(
        "words",
        _drop_first("words", 1),
        lambda word, following: word.eqNullSafe(following),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("non_letters", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_non_letters": F.length("non_letters"),
        "n_capitals": F.regexp_count("text", F.lit(_UPPERCASE_PATTERN)),
        "n_echoes": F.size(F.array_remove(echoes, False)),
    }
    named = (count.cast("long").alias(name) for name, count in counts.items())
    return _with_repeat_words(split).select(*docs.select(*carried).columns, *named)


def signal_columns() -> dict[str, Column]:
    """Ratios of the counts that do not depend on a text's length. They are null for a text without words."""
    return {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbols": F.try_divide("n_symbols", "n_words"),
        "non_letters": F.try_divide("n_non_letters", "word_chars"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
        "duplicate_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_passages": F.try_divide("n_repeat_words", "n_words"),
        "echoed_words": F.try_divide("n_echoes", "n_words"),
    }
