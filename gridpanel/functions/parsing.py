"""Strict parsers for the text in report cells.

Each parser ignores surrounding whitespace and returns null for malformed input, regardless of the
session's ANSI mode or parser policy. A regex validates the format before casting, because Spark's
casts alone also accept strings such as ``2016``, ``NaN`` or ``1.5d``.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

_YEAR = r"((?!0000)\d{4})"
_US_DATE = rf"(\d\d?)/(\d\d?)/{_YEAR}"
_ISO_DATE = rf"{_YEAR}-(\d\d)-(\d\d)"
_DATE_KEY = rf"{_YEAR}(\d\d)(\d\d)"
_TIME_OF_DAY = r"((?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d)?)"
_HOUR_ENDING = r"\+?0*([1-9]|1\d|2[0-4])(?:\.0*)?"
_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Rearranges strings like 06/09/2016 07:00:00 into ISO order. The later cast validates the digits.
_PADDED_HOUR = """
    CASE WHEN octet_length({text}) = 19 AND endswith({text}, ':00:00') AND instr({text}, '0000') = 0
          AND substr({text}, 3, 1) = '/' AND substr({text}, 6, 1) = '/' AND instr({text}, ' ') = 11
         THEN concat(substr({text}, 7, 4), '-', substr({text}, 1, 2), '-', substr({text}, 4, 2),
                     substr({text}, 11, 9)) END
"""

# Matches a comma and the following cell. Quoted cells may contain commas and doubled quotes.
_CSV_CELL = r',((?:"[^"]*+(?:""[^"]*+)*+)?[^,]*+)'

# Matches a quoted cell's opening quote, an escaped (doubled) quote, or its closing quote.
_QUOTING = r'\A"|"(")|"(?=\s*\z)'


def _reformat(text: Column | str, pattern: str, template: str) -> Column:
    """Fill ``template`` from ``pattern``'s groups. A non-match leaves them empty, so casts fail."""
    return regexp_replace(text, rf"(?s)\A(?:\s*+{pattern}\s*+|.*)\z", template)


def parse_us_date(text: Column | str) -> Column:
    """Parse a date formatted as ``06/09/2016`` or ``6/9/2016``."""
    return _reformat(text, _US_DATE, "$3-$1-$2").try_cast("date")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date formatted as ``2016-06-09``."""
    return _reformat(text, _ISO_DATE, "$1-$2-$3").try_cast("date")


def parse_any_date(text: Column | str) -> Column:
    """Parse a date in either ISO or US format."""
    return coalesce(parse_iso_date(text), parse_us_date(text))


def parse_date_key(text: Column | str) -> Column:
    """Parse a date formatted as ``20160609``, as used in file names."""
    return _reformat(text, _DATE_KEY, "$1-$2-$3").try_cast("date")


def parse_us_time(column: str) -> Column:
    """A zone-less time written ``06/09/2016 07:00:00`` or ``6/9/2016 7:00``.

    Most offers state a zero-padded whole hour, which is cut apart by position without the pattern.
    """
    fast_path = expr(_PADDED_HOUR.format(text=f"`{column}`")).try_cast("timestamp_ntz")
    fallback = _reformat(column, f"{_US_DATE} {_TIME_OF_DAY}", "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )
    return coalesce(fast_path, fallback)


def parse_hour_ending(text: Column | str) -> Column:
    """Parse an integer hour ending from 1 to 24, formatted as ``7`` or ``7.0``."""
    return _reformat(text, _HOUR_ENDING, "$1").try_cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_whole_number(text: Column, dtype: str) -> Column:
    """Parse an ``int`` or ``bigint`` formatted as ``61`` or ``61.0``."""
    return coalesce(
        text.try_cast(dtype), _reformat(text, r"([+-]?\d+)\.0*", "$1").try_cast(dtype)
    )


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(string.whitespace))


def csv_cells(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted cells, preserving whitespace."""

    def unquote(cell: Column) -> Column:
        return when(
            cell.startswith('"'), regexp_replace(cell, _QUOTING, "$1")
        ).otherwise(cell)

    cells = regexp_extract_all(concat(lit(","), line), lit(_CSV_CELL))
    return when(line.contains('"'), transform(cells, unquote)).otherwise(
        split(line, ",")
    )
