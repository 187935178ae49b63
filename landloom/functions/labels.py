"""Parse class codes into integer labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, when

# A label is an optional sign and 1 to 9 ASCII digits, padded by spaces, tabs or line breaks.
_LABEL = r"\A[ \t\r\n]*([+-]?[0-9]{1,9})[ \t\r\n]*\z"
_BLANK = r"\A[ \t\r\n]*\z"


def label_from_text(code: Column) -> Column:
    """Parse a string code as an integer ('011' becomes 11), or return null if it is invalid."""
    return regexp_extract(code, _LABEL, 1).try_cast("bigint")


def label_from_number(code: Column) -> Column:
    """Truncate a numeric code toward zero, or return null if it exceeds nine integer digits."""
    return when(F.abs(code.cast("double")) < 1e9, code.cast("bigint"))


def label_error_reason(code: Column, label: Column) -> Column:
    """Return 'missing' or 'malformed' for a code that failed to parse, otherwise null."""
    is_blank = code.isNull() | code.cast("string").rlike(_BLANK)
    return when(label.isNull(), when(is_blank, "missing").otherwise("malformed"))
