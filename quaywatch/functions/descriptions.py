"""Extract sections, code examples and SQL features from notice descriptions, and detect scraped site navigation."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaywatch.functions.markup import strip_tags
from quaywatch.functions.text import (
    Text,
    all_matches,
    first_match,
    has_match,
    truncate_text,
    is_non_empty,
    strip,
    replace_matches,
    evaluate_once,
)

# Menu phrases on the documentation site. Three or more near the start mean a menu was scraped instead of the notice.
NAVIGATION_PHRASES = (
    "All release notes",
    "release notes",
    "Behavior change policy",
    "Current bundles",
    "Client versions",
    "Monthly release notes",
    "Vendor Connector",
    "Native SDK",
    "Bundle (Disabled",
)
NAVIGATION_SCAN_CHARS = 600
MIN_POLLUTION_SIGNALS = 3


class Section(NamedTuple):
    pattern: str
    shown_length: int


# The three standard sections of a notice. Each extends to the next expected heading or the end of the text.
SECTIONS = {
    "before_text": Section(
        r"(?is)Before the change[:\s]+(.*?)(?=After the change|What you need|\z)", 800
    ),
    "after_text": Section(
        r"(?is)After the change[:\s]+(.*?)(?=What you need to do|What to do|\z)", 900
    ),
    "what_to_do": Section(r"(?is)What you need to do[:\s]+(.*)", 1000),
}

# Code block patterns, and the keywords that distinguish SQL from prose when the markup is ambiguous.
_FENCED_BLOCK = r"(?s)```[a-zA-Z]*\s*(.*?)```"
_COPY_BUTTON_BLOCK = r"(?i)Copy code\s*\n((?:(?!Copy code)[^\n]+\n?){1,30})"
_INDENTED_BLOCK = r"(?m)(?:(?:^|\n)(?: {4}|\t)[^\n]+)++"
_CALLOUT_BLOCK = r"(?is):::(?:note|tip|warning|caution)[^\n]*\n(.*?):::"
_COPY_BUTTON_KEYWORDS = (
    "SELECT",
    "INSERT",
    "UPDATE",
    "CREATE",
    "ALTER",
    "DROP",
    "WITH",
)
_INDENTED_KEYWORDS = (*_COPY_BUTTON_KEYWORDS, "FROM")
_CALLOUT_KEYWORDS = ("SELECT", "CREATE", "ALTER", "DROP")

# Examples are deduplicated on their first 80 code points and limited to eight per notice.
_EXAMPLE_DEDUP_KEY_LENGTH = 80
MAX_EXAMPLES = 8

# SQL features that make good starting points for a detection query.
_SQL_FEATURES = (
    "TO_CHAR",
    "TO_DATE",
    "TO_TIMESTAMP",
    r"JOIN\s+\w+\s+USING",
    "COPY_HISTORY",
    "METERING_HISTORY",
    "ALERT_HISTORY",
    r"SHOW\s+\w+",
    r"GRANT\s+\w+",
)
MAX_MENTIONS = 5


def navigation_signals(description: Text) -> Column:
    """Count the navigation phrases found near the start of the description, where a scraped menu would appear."""
    prefix = F.lower(
        truncate_text(F.coalesce(description, F.lit("")), NAVIGATION_SCAN_CHARS)
    )
    return evaluate_once(
        prefix,
        lambda text: sum(
            text.contains(phrase.lower()).cast("int") for phrase in NAVIGATION_PHRASES
        ),
    )


def assess_quality(description: Text) -> Column:
    """Return a struct with the description's ``signal_count`` and its ``polluted`` and ``usable`` flags."""

    def build_quality_struct(signal_count: Column) -> Column:
        polluted = signal_count >= MIN_POLLUTION_SIGNALS
        usable = is_non_empty(description) & ~polluted
        return F.struct(
            signal_count.alias("signal_count"),
            polluted.alias("polluted"),
            usable.alias("usable"),
        )

    return evaluate_once(navigation_signals(description), build_quality_struct)


def is_polluted(description: Text) -> Column:
    """Check whether the description is site navigation rather than content."""
    return assess_quality(description)["polluted"]


def is_usable(description: Text) -> Column:
    """Check whether the description is non-empty and not polluted by site navigation."""
    return assess_quality(description)["usable"]


def _extract_full_section(description: Text, name: str) -> Column:
    return strip(
        first_match(
            strip_tags(F.coalesce(description, F.lit(""))), SECTIONS[name].pattern
        )
    )


def extract_sections(description: Text) -> dict[str, Column]:
    """Return the standard sections keyed by column name, truncated for display. Missing sections are empty."""
    return {
        name: truncate_text(
            _extract_full_section(description, name), section.shown_length
        )
        for name, section in SECTIONS.items()
    }


def sql_mentions(description: Text) -> Column:
    """Extract the first ``MAX_MENTIONS`` distinct SQL features, verbatim, from ``what_to_do`` and ``after_text``."""
    guidance = F.concat_ws(
        " ",
        _extract_full_section(description, "what_to_do"),
        _extract_full_section(description, "after_text"),
    )
    return F.slice(
        F.array_distinct(
            all_matches(guidance, rf"(?i)\b({'|'.join(_SQL_FEATURES)})\b")
        ),
        1,
        MAX_MENTIONS,
    )


def _filter_code_blocks(
    blocks: Column, length_threshold: int = 0, keywords: Sequence[str] = ()
) -> Column:
    """Keep blocks that are longer than ``length_threshold`` and contain one of the keywords, if any are given."""
    keyword_pattern = "(?i)" + "|".join(keywords)
    return F.filter(
        blocks,
        lambda block: (F.length(strip(block)) > length_threshold)
        & has_match(block, keyword_pattern),
    )


def code_examples(description: Text) -> Column:
    """Extract deduplicated code examples from the highest-priority block format present, then SQL from callouts."""
    empty_array = F.array().cast("array<string>")

    def extract_blocks(pattern: str, *markers: str, group: int = 1) -> Column:
        """Return all matches. Every match contains a marker, so checking for one skips the regex on most rows."""
        has_marker = reduce(
            or_, (F.contains(description, F.lit(marker)) for marker in markers)
        )
        return F.when(has_marker, all_matches(description, pattern, group)).otherwise(
            empty_array
        )

    blocks_by_format = F.array(
        _filter_code_blocks(extract_blocks(_FENCED_BLOCK, "```"), 10),
        _filter_code_blocks(
            extract_blocks(_COPY_BUTTON_BLOCK, "\n"), 10, _COPY_BUTTON_KEYWORDS
        ),
        F.transform(
            _filter_code_blocks(
                extract_blocks(_INDENTED_BLOCK, "    ", "\t", group=0),
                15,
                _INDENTED_KEYWORDS,
            ),
            lambda block: replace_matches(block, r"(?m)^(?: {4}|\t)"),
        ),
    )
    preferred_blocks = F.flatten(
        F.slice(F.filter(blocks_by_format, lambda blocks: F.size(blocks) > 0), 1, 1)
    )
    callouts = _filter_code_blocks(
        extract_blocks(_CALLOUT_BLOCK, ":::"), keywords=_CALLOUT_KEYWORDS
    )

    def append_if_unique(acc: Column, example: Column) -> Column:
        is_duplicate = F.exists(
            acc,
            lambda other: truncate_text(other, _EXAMPLE_DEDUP_KEY_LENGTH)
            == truncate_text(example, _EXAMPLE_DEDUP_KEY_LENGTH),
        )
        return F.when((F.size(acc) == MAX_EXAMPLES) | is_duplicate, acc).otherwise(
            F.array_append(acc, example)
        )

    return F.aggregate(
        F.transform(F.concat(preferred_blocks, callouts), strip),
        empty_array,
        append_if_unique,
    )
