"""Column expressions shared by the text operators."""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on whitespace, which in Spark regexes means space or ASCII 9 to 13."""
    return F.array_remove(F.split(text, r"\s"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def null_safe_key(column: str) -> Column:
    """Build a non-null join key so that rows with null values match each other."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def in_fold(fold: int, folds: int, id_column: str = "doc_id") -> Column:
    """Check that the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col(id_column).cast("string")) % folds).eqNullSafe(fold)


def _quote_columns_except(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [
        "`" + name.replace("`", "``") + "`"
        for name in names
        if name.lower() not in excluded_lower
    ]


def pack_row(keep: Sequence[str] | None = None) -> Column:
    """Pack the ``keep`` columns (default: all) into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct(
        *(["*"] if keep is None else _quote_columns_except(keep, ()))
    ).alias("row")


def unpack_row(df: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, which replace packed columns of the same name."""
    passthrough_cols = _quote_columns_except(
        df.schema["row"].dataType.names, df.select(*result_cols).columns
    )
    return df.select(*(f"row.{name}" for name in passthrough_cols), *result_cols)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    return unpack_row(df.select(pack_row(), struct_col.alias("result")), "result.*")
