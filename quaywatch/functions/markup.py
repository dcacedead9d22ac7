"""Normalize URLs and extract titles and plain text from Markdown and HTML documentation pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaywatch.functions.text import (
    Text,
    first_match,
    first_match_of,
    has_match,
    truncate_text,
    split_lines,
    strip,
    replace_matches,
    evaluate_once,
)

# Limits in code points: maximum stored title length, maximum stored synopsis length, the budget after which no new
# synopsis line is started, and minimum line length.
TITLE_LENGTH = 500
SYNOPSIS_LENGTH = 2000
SYNOPSIS_CHAR_BUDGET = 1500
MIN_LINE_LENGTH = 3

# Prefixes of headings and of the boilerplate sentences common to all notices.
BOILERPLATE_PREFIXES = (
    "#",
    "This behavior change is in",
    "For the current status",
    "For more information",
    "See also",
    r"Ref:\s*\d",
)

# Patterns for any tag, a top-level Markdown heading, Markdown emphasis and a top-level HTML heading.
_TAG = r"<[^>]+>"
_MARKDOWN_HEADING = r"(?m)^#\s+(.+)$"
_MARKDOWN_EMPHASIS = r"\*{1,2}([^*]+)\*{1,2}"
_HTML_HEADING = r"(?is)<h1[^>]*>(.*?)</h1>"

# HTML elements that contain the main content, in priority order.
_HTML_CONTENT = (r"(?is)<main[^>]*>(.*?)</main>", r"(?is)<article[^>]*>(.*?)</article>")

# (pattern, replacement) pairs, applied in order to convert HTML to plain text.
_HTML_NOISE = (
    (r"(?is)<script[^>]*>.*?</script>", ""),
    (r"(?is)<style[^>]*>.*?</style>", ""),
    (_TAG, " "),
    (r"\{[^}]*\}", " "),
    (r"\s+", " "),
)


def is_markdown_url(url: Text) -> Column:
    """Check whether the URL points to the Markdown version of a page."""
    return F.rtrim(url, F.lit("/")).endswith(".md")


def base_url(url: Text) -> Column:
    """Return a page's canonical URL by removing trailing slashes and then one '.md' suffix."""
    return replace_matches(F.rtrim(url, F.lit("/")), r"\.md\z")


def strip_tags(text: Text, replacement: str = "") -> Column:
    """Replace every ``<tag>`` in the text with ``replacement``."""
    return replace_matches(text, _TAG, replacement)


def markdown_title(body: Text) -> Column:
    """Return the first top-level heading without emphasis markers, or an empty string if there is none."""
    heading = first_match(body, _MARKDOWN_HEADING)
    return truncate_text(
        strip(replace_matches(heading, _MARKDOWN_EMPHASIS, "$1")), TITLE_LENGTH
    )


def _take_lines_within_budget(prose: Column) -> Column:
    """Keep the lines that start within ``SYNOPSIS_CHAR_BUDGET`` characters, not counting newlines."""
    leading_lines = first_match(
        prose, rf"\A(?:\n?[^\n]){{0,{SYNOPSIS_CHAR_BUDGET + 1}}}+[^\n]*", 0
    )
    return F.when(F.octet_length(prose) <= SYNOPSIS_CHAR_BUDGET, prose).otherwise(
        leading_lines
    )


def markdown_synopsis(body: Text) -> Column:
    """Build a synopsis from the first content lines of a page, excluding headings, boilerplate and inline tags."""
    boilerplate_pattern = rf"(?i)\A(?:{'|'.join(BOILERPLATE_PREFIXES)})"
    # Only strip tags that open and close on the same line; in Java regexes, \v matches any line break.
    untagged_body = replace_matches(body, r"<[^>\v]+>")
    content_lines = F.filter(
        F.transform(split_lines(untagged_body), strip),
        lambda line: (F.length(line) >= MIN_LINE_LENGTH)
        & ~has_match(line, boilerplate_pattern),
    )
    return truncate_text(
        evaluate_once(F.array_join(content_lines, "\n"), _take_lines_within_budget),
        SYNOPSIS_LENGTH,
    )


def html_title(body: Text) -> Column:
    """Return the text of the first ``<h1>``, or an empty string if there is none."""
    return truncate_text(
        strip(strip_tags(first_match(body, _HTML_HEADING))), TITLE_LENGTH
    )


def html_synopsis(body: Text) -> Column:
    """Build a synopsis from the leading text of ``<main>``, falling back to ``<article>`` and then the whole page."""
    content = F.coalesce(first_match_of(body, *_HTML_CONTENT), body)
    for pattern, replacement in _HTML_NOISE:
        content = replace_matches(content, pattern, replacement)
    return truncate_text(strip(content), SYNOPSIS_LENGTH)
