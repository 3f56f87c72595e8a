"""Parse numbers and ids from manually entered text. Invalid numbers return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid range of publication years.
MIN_YEAR = 1800
MAX_YEAR = 2030

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_FLOAT_PATTERN = (
    r"(?i)\A\s*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan)\s*\z"
)
# Matches a field and its trailing semicolon. Possessive quantifiers prevent stack overflows on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^;]*+);'


def parse_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer: '07' and '+6' are valid, '7.5' is not."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_float(text: Column) -> Column:
    """Parse a decimal float, rejecting Java literals such as '30d' that a plain cast would accept."""
    return F.when(text.rlike(_FLOAT_PATTERN), text.try_cast("float"))


def parse_year(text: Column) -> Column:
    """Parse the digits of ``text`` as a year in the valid range: 'c1999' returns 1999, '1999.0' returns null."""
    year = F.regexp_replace(text, "[^0-9]", "").try_cast("int")
    return F.when(year.between(MIN_YEAR, MAX_YEAR), year)


def extract_leading_fields(line: Column, max_fields: int) -> Column:
    """Extract up to ``max_fields`` leading fields from a CSV line, preserving quotes. The rest is not parsed."""
    prefix = F.regexp_extract(
        F.concat(line, F.lit(";")), f"^(?:{_FIELD_PATTERN}){{1,{max_fields}}}", 0
    )
    return F.regexp_extract_all(prefix, F.lit(_FIELD_PATTERN))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside them. Return null if empty."""
    is_quoted = field.startswith('"') & field.endswith('"')
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '"', '""'), F.when(is_quoted, unescaped).otherwise(field)
    )


def count_fields(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring semicolons inside quotes."""
    return F.length(F.regexp_replace(line, '"[^"]*"?|[^";]+', "")) + 1


def normalize_id(text: Column) -> Column:
    """Normalize a typed or spreadsheet-edited id: strip blanks, hyphens, quotes and leading zeros, and uppercase x."""
    return F.nullif(F.ltrim(F.translate(text, "x \t-'\"", "X"), F.lit("0")), F.lit(""))
