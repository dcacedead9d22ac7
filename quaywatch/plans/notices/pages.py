"""Deduplicate raw page fetches and parse lifecycle dates and notices from bundle pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywatch.functions import markup
from quaywatch.functions.text import (
    all_matches,
    count_matches,
    first_match_of,
    has_match,
    truncate_text,
    is_non_empty,
    concat_non_null,
    map_literals,
    strip,
    replace_matches,
)
from quaywatch.operators.ranking import first_per_group

DOCS_ROOT = "https://docs.vendor.example/en/release-notes/bcr-bundles/"
_BUNDLE_SUFFIX = "_bundle"

# Regex patterns for each lifecycle date, in priority order. The dates are disabled by default (dbd), enabled by default
# (ebd) and generally enabled (ge).
_PLANNED_DATE_PATTERN = r"planned to change in ([A-Za-z]+ [\d,-]+ \d{4}|[A-Za-z]+ \d{4})[^.]{0,60}?to[^.]{0,30}?"
LIFECYCLE_PATTERNS = {
    "dbd": (r"Introduced in the [^(]+\(([^)]+)\)",),
    "ebd": (
        r"Status changed in the [^(]+\(([^)]+)\)",
        _PLANNED_DATE_PATTERN + "Enabled by Default",
    ),
    "ge": (_PLANNED_DATE_PATTERN + "Generally Enabled",),
}

# Regex patterns for a bundle page's table: a row's first two cells, a link to a notice, and a bold category label.
_TABLE_ROW = r"(?is)<tr[^>]*>\s*<td[^>]*>(.*?)</td>\s*<td[^>]*>(.*?)</td>"
_NOTICE_PATH = r"(?:/en)?/release-notes/bcr-bundles/(\d{4}_\d{2}/bcr-\d+)"
_NOTICE_LINKS = (rf"""href=["']{_NOTICE_PATH}["']""", rf"\[\]\({_NOTICE_PATH}\)")
_BOLD_LABELS = (r"<(?:strong|b)[^>]*>([^<]+)</(?:strong|b)>", r"^\*\*(.+?)\*\*$")

# Bold column headings that must not be parsed as categories, and the valid impact levels.
COLUMN_HEADINGS = ("Impact Score", "Additional Notes", "Notes", "Comments")
IMPACTS = ("High", "Medium", "Low")

_NOTICE_MARKER = "/bcr-"
_SNIPPET_CONTEXT_CHARS = 200


def extract_notice_number(col_name: str) -> Column:
    """Extract the trailing number from a notice id or path."""
    return F.substring_index(col_name, _NOTICE_MARKER, -1)


def select_preferred_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest successful Markdown fetch per page, falling back to the latest successful HTML fetch.

    Pages with no successful fetch get an empty body.
    """
    succeeded = F.col("http_status") == 200
    attempts = fetches.select(
        markup.base_url("url").alias("base_url"),
        F.when(succeeded, F.col("fetch_id")).alias("fetch_id"),
        F.when(succeeded, markup.is_markdown_url("url")).alias("is_markdown"),
        F.when(succeeded, F.col("body")).alias("body"),
        "fetched_at",
    )
    order = [F.desc_nulls_last("is_markdown"), F.desc("fetched_at"), F.desc("fetch_id")]
    return (
        first_per_group(attempts, ["base_url"], order)
        .drop("fetched_at")
        .fillna({"is_markdown": True, "body": ""})
    )


def get_readable_pages(fetches: DataFrame) -> DataFrame:
    """Return the rows from :func:`select_preferred_fetches` that have a non-empty body."""
    return select_preferred_fetches(fetches.filter(F.col("http_status") == 200)).filter(
        is_non_empty("body")
    )


def extract_summaries(pages: DataFrame) -> DataFrame:
    """Extract the title and synopsis of each page from :func:`get_readable_pages`, parsing it as Markdown or HTML."""
    is_markdown = F.col("is_markdown")
    return pages.select(
        "base_url",
        F.when(is_markdown, markup.markdown_title("body"))
        .otherwise(markup.html_title("body"))
        .alias("title"),
        F.when(is_markdown, markup.markdown_synopsis("body"))
        .otherwise(markup.html_synopsis("body"))
        .alias("synopsis"),
    )


def get_bundle_pages(fetches: DataFrame, docs_root: str = DOCS_ROOT) -> DataFrame:
    """Return readable bundle pages with ``bundle_id``. Other pages are filtered out at the scan, before any shuffle."""
    url, base_url = F.col("url"), F.col("base_url")
    pages = get_readable_pages(
        fetches.filter(url.startswith(docs_root) & url.contains(_BUNDLE_SUFFIX))
    )
    bundle_id = F.substring(
        base_url,
        len(docs_root) + 1,
        F.length(base_url) - len(docs_root + _BUNDLE_SUFFIX),
    )
    return pages.filter(base_url.endswith(_BUNDLE_SUFFIX)).withColumn(
        "bundle_id", bundle_id
    )


def with_lifecycle_dates(pages: DataFrame) -> DataFrame:
    """Add ``dbd``, ``ebd`` and ``ge`` to bundle pages as unparsed date strings, empty when not found."""
    plain_text = replace_matches(markup.strip_tags("body", " "), r"\s+", " ")
    dates = {
        name: F.coalesce(
            strip(
                first_match_of("_prose", *(f"(?i){pattern}" for pattern in patterns))
            ),
            F.lit(""),
        )
        for name, patterns in LIFECYCLE_PATTERNS.items()
    }
    return pages.withColumn("_prose", plain_text).withColumns(dates).drop("_prose")


def extract_notice_rows(
    pages: DataFrame, *passthrough_cols: str, docs_root: str = DOCS_ROOT
) -> DataFrame:
    """Return one row per notice link in each bundle page's table, including the page's ``passthrough_cols``.

    A row without a link may hold a category label, which is forward-filled until the next label. The forward-fill
    window covers a single page and reuses the partitioning from page deduplication.
    """
    cells = F.arrays_zip(
        all_matches("body", _TABLE_ROW, 1).alias("first"),
        all_matches("body", _TABLE_ROW, 2).alias("second"),
    )
    table_rows = pages.select(
        "*", F.posexplode(cells).alias("place", "cells")
    ).withColumns(
        {
            "link": first_match_of("cells.first", *_NOTICE_LINKS),
            "label": strip(first_match_of(strip("cells.first"), *_BOLD_LABELS)),
        }
    )
    running_window = (
        Window.partitionBy("base_url")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    category = F.when(
        F.col("link").isNull() & ~F.col("label").isin("", *COLUMN_HEADINGS),
        F.col("label"),
    )
    impact_text = F.lower(strip(markup.strip_tags("cells.second")))
    return (
        table_rows.withColumns(
            {
                "row_no": F.count("link").over(running_window),
                "category": F.last(category, True).over(running_window),
            }
        )
        .filter(F.col("link").isNotNull())
        .select(
            "bundle_id",
            F.col("row_no").cast("int"),
            concat_non_null(
                F.col("bundle_id"), _NOTICE_MARKER, extract_notice_number("link")
            ).alias("bcr_id"),
            F.coalesce("category", F.lit("General")).alias("category"),
            map_literals(
                impact_text, {level.lower(): level for level in IMPACTS}, "TBD"
            ).alias("impact"),
            concat_non_null(docs_root, F.col("link")).alias("docs_url"),
            *passthrough_cols,
        )
    )


def find_unparsable_pages(pages: DataFrame) -> DataFrame:
    """Return the bundle pages for which :func:`extract_notice_rows` yields no rows.

    Each row has the notice link count and a snippet around the first link, or the start of the body if there is none.
    """
    has_notice_rows = F.exists(
        all_matches("body", _TABLE_ROW, 1),
        lambda cell: has_match(cell, "|".join(_NOTICE_LINKS)),
    )
    link_pos = F.instr("body", _NOTICE_MARKER)
    start = F.greatest(link_pos - _SNIPPET_CONTEXT_CHARS, F.lit(1))
    link_snippet = F.substring("body", start, link_pos + _SNIPPET_CONTEXT_CHARS - start)
    return pages.filter(~has_notice_rows).select(
        "bundle_id",
        "is_markdown",
        count_matches("body", rf"{_NOTICE_MARKER}\d+").alias("link_count"),
        F.when(link_pos > 0, link_snippet)
        .otherwise(truncate_text("body", 2 * _SNIPPET_CONTEXT_CHARS))
        .alias("snippet"),
    )
