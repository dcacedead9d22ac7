"""Parse raw LLM responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaywatch.functions.text import (
    Text,
    split_lines,
    strip,
    replace_matches,
    evaluate_once,
)

# Markdown code fences: one at the start of a line, with an optional language tag, and one at the end of the text.
_OPENING_FENCE = r"(?m)^```[a-zA-Z]*\s*"
_CLOSING_FENCE = r"```\s*\z"


def without_fences(reply: Text) -> Column:
    """Strip the Markdown code fences that models often wrap around a reply."""
    return strip(
        replace_matches(replace_matches(strip(reply), _OPENING_FENCE), _CLOSING_FENCE)
    )


def _parse_field(line: Column, place: Column) -> Column:
    name = F.upper(strip(F.substring_index(line, ":", 1)))
    value = strip(F.split(line, ":", 2)[1])
    return F.struct(name.alias("name"), place.alias("place"), value.alias("value"))


def _deduplicate_fields(ordered: Column) -> Column:
    return F.filter(
        ordered,
        lambda field, index: ~field["name"].eqNullSafe(
            F.get(ordered, index + 1)["name"]
        ),
    )


def reply_fields(reply: Text) -> Column:
    """Parse the reply's 'KEY: value' lines into a map with uppercase keys, keeping the last value for each key."""
    key_value_lines = F.filter(
        split_lines(without_fences(reply)), lambda line: line.contains(":")
    )
    fields = evaluate_once(
        F.sort_array(F.transform(key_value_lines, _parse_field)), _deduplicate_fields
    )
    return F.map_from_entries(
        F.transform(fields, lambda field: F.struct(field["name"], field["value"]))
    )
