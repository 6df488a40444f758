"""Stored value texts to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number (optional sign, digits with an optional fraction or a fraction
# alone, optional exponent), or NaN / Infinity in any case.  Status texts such as
# 'Bad Input' do not match.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(?i)(nan|[+-]?infinity)$"
# White space trimmed before reading.
BLANKS = " \t\n\r\f\u000b"


def value_double(text: Column | str) -> Column:
    """Read a value text as a double after trimming white space.

    Status texts, the empty text and NULL give NULL.  The cast runs first and
    the regular expression only confirms texts the cast accepted, so texts Spark
    would otherwise read, such as '1d' or 'inf', stay missing.
    """
    t = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(BLANKS))
    number = t.try_cast("double")
    return F.when(number.isNotNull() & t.rlike(NUMBER_TEXT), number)
