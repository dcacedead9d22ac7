"""Text column sanitization shared by all operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))
