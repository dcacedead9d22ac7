"""Unicode-aware text helpers.

Spark's ``trim`` removes only the space character, and its regular expressions treat ``\\s``, ``\\w`` and case as ASCII.
Web pages and user input contain non-breaking spaces and accented letters, so all text processing uses these helpers.
"""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Enable Unicode character classes and case folding; only a line feed terminates a line for ``^``, ``$`` and ``.``.
_REGEX_FLAGS = "(?Ud)"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. In filters and branches Spark would recompute it per use."""
    return F.transform(F.array(value), func)[0]


def strip(text: Text) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Text) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Text) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return null_if_empty(strip(text))


def is_non_empty(text: Text) -> Column:
    """Check whether the text is neither null nor empty. The result is never null."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def default_if_empty(text: Text, fallback: Column | str) -> Column:
    """Replace null or empty text with ``fallback`` (a column or a literal)."""
    return F.coalesce(null_if_empty(text), F.lit(fallback))


def truncate_text(text: Text, length: int) -> Column:
    """Truncate the text to ``length`` code points."""
    return F.substring(text, 1, length)


def concat_non_null(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, skipping nulls."""
    return F.concat_ws("", *(F.lit(part) for part in parts))


def map_literals(
    text: Column, mapping: Mapping[str, int | str], default: int | str | None = None
) -> Column:
    """Look up the text in ``mapping``, returning ``default`` for missing or null keys."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup_map, text), F.lit(default))


def split_lines(text: Text) -> Column:
    """Split the text on Unicode line breaks."""
    return F.split(text, r"\R")


def like_literals(pattern: str) -> list[str]:
    """Split a LIKE pattern on its wildcards and return the literal segments."""
    return re.split("[%_]", pattern)


def like_with_pushdown(text: Column, pattern: str) -> Column:
    """Apply LIKE with an extra prefix predicate that can be pushed down to skip Parquet row groups."""
    return text.startswith(like_literals(pattern)[0]) & text.like(pattern)


def has_match(text: Text, pattern: str) -> Column:
    """Check whether the pattern matches anywhere in the text."""
    return F.regexp_like(text, F.lit(_REGEX_FLAGS + pattern))


def first_match(text: Text, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or an empty string if there is no match."""
    return F.regexp_extract(text, _REGEX_FLAGS + pattern, group)


def first_match_of(text: Text, *patterns: str) -> Column:
    """Return capture group 1 of the first matching pattern, even if it is empty, or null if no pattern matches."""
    return F.coalesce(*(F.get(all_matches(text, pattern), 0) for pattern in patterns))


def all_matches(text: Text, pattern: str, group: int = 1) -> Column:
    """Return a capture group from every match, in order of appearance."""
    return F.regexp_extract_all(text, F.lit(_REGEX_FLAGS + pattern), group)


def count_matches(text: Text, pattern: str) -> Column:
    """Count the matches of the pattern in the text."""
    return F.regexp_count(text, F.lit(_REGEX_FLAGS + pattern))


def replace_matches(text: Text, pattern: str, replacement: Column | str = "") -> Column:
    """Replace every match of the pattern. The replacement can reference capture groups, e.g. ``$1``."""
    return F.regexp_replace(text, _REGEX_FLAGS + pattern, replacement)


def parse_json(text: Text, data_type: str) -> Column:
    """Parse the text as a single JSON value of ``data_type``, returning null for anything else.

    On its own, ``from_json`` ignores trailing content and coerces a single object to a one-element array.
    Wrapping the text as ``[text,null]`` forces the parser to validate the entire input.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(",null]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )
    return evaluate_once(
        parsed,
        lambda pair: F.when(
            (F.size(pair) == 2) & F.get(pair, 1).isNull(), F.get(pair, 0)
        ),
    )
