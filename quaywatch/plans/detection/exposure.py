"""Measure each notice's exposure by matching its pattern against the query history.

Many notices share a pattern, so metrics are computed once per distinct pattern and joined back to the notices.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.dates import to_calendar_date, timestamp_ntz_lit
from quaywatch.functions.numbers import percent
from quaywatch.functions.text import truncate_text, concat_non_null
from quaywatch.operators.joins import fan_out_join, lookup_join
from quaywatch.operators.matching import matching_rows, pattern_key
from quaywatch.operators.ranking import add_row_number, top_k_per_group
from quaywatch.plans.detection.saved_queries import LOOKBACK_WINDOWS
from quaywatch.plans.regression.error_rates import has_failed
from quaywatch.plans.review.board import with_countdown
from quaywatch.sources.workspace import materialize

# Limits on rows per sample, examples per run summary, and the length of each example.
SAMPLE_ROWS = 200
SUMMARY_EXAMPLES = 3
EXAMPLE_LENGTH = 200


def get_monitored_notices(queries: DataFrame, *carried: str) -> DataFrame:
    """Select ``bcr_id``, ``pattern`` and the ``carried`` columns of saved queries with a pattern, approved or not."""
    return queries.filter(F.col("match_pattern").isNotNull()).select(
        "bcr_id", pattern_key("match_pattern"), *carried
    )


def _in_window(today: date, days: int) -> Column:
    return F.col("start_time") >= timestamp_ntz_lit(today - timedelta(days=days))


def _match_patterns(history: DataFrame, notices: DataFrame) -> DataFrame:
    return matching_rows(history, "query_text", "query_id", notices)


def _count_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("pattern").agg(F.count("*").alias("affected_count"))


def _get_latest_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        matches, ["pattern"], [F.desc("start_time"), "query_id"], k, "sample_no"
    )


def find_recent_matches(
    notices: DataFrame, history: DataFrame, today: date, days: int
) -> DataFrame:
    """Return one row per statement and matching ``pattern``, starting from midnight ``days`` days ago."""
    return _match_patterns(history.filter(_in_window(today, days)), notices)


def select_example_columns(matches: DataFrame) -> DataFrame:
    """Select only the columns that :func:`summarize_findings` needs."""
    return matches.select(
        "pattern",
        "start_time",
        "query_id",
        truncate_text("query_text", EXAMPLE_LENGTH).alias("example"),
    )


def summarize_findings(notices: DataFrame, examples: DataFrame, days: int) -> DataFrame:
    """Return each monitored notice with its ``affected_count`` and a ``signal_summary`` quoting its latest matches."""
    sorted_examples = F.sort_array(F.collect_list(F.struct("sample_no", "example")))[
        "example"
    ]
    examples_by_pattern = (
        _get_latest_matches(examples, SUMMARY_EXAMPLES)
        .groupBy("pattern")
        .agg(
            F.concat(
                F.lit(" | Examples: "), F.array_join(sorted_examples, " /// ")
            ).alias("quotes")
        )
    )
    count = F.zeroifnull("affected_count")
    summary = concat_non_null(
        count,
        f" rows matched in Last {days} {'day' if days == 1 else 'days'}",
        F.col("quotes"),
    )
    findings = lookup_join(
        notices,
        _count_matches(examples).join(examples_by_pattern, "pattern"),
        ["pattern"],
    )
    return findings.withColumns(
        {"affected_count": count, "signal_summary": summary}
    ).drop("pattern", "quotes")


def get_match_samples(
    queries: DataFrame, history: DataFrame, today: date, days: int, k: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the ``k`` latest statements in the lookback window that match each notice's pattern."""
    notices = get_monitored_notices(queries)
    latest_matches = _get_latest_matches(
        find_recent_matches(notices, history, today, days), k
    )
    return fan_out_join(notices, "bcr_id", latest_matches, ["pattern"]).select(
        "bcr_id", "query_id", "sample_no", "start_time", "user_name", "query_text"
    )


def compute_affected_shares(
    queries: DataFrame,
    history: DataFrame,
    today: date,
    windows: Sequence[int] = LOOKBACK_WINDOWS,
) -> DataFrame:
    """Compute the percentage of statements matched per monitored notice and lookback window in one matching pass."""
    notices = get_monitored_notices(queries)
    recent = history.filter(_in_window(today, max(windows)))
    window_counts = F.array(*(F.count_if(_in_window(today, days)) for days in windows))
    match_counts = (
        _match_patterns(recent, notices)
        .groupBy("pattern")
        .agg(window_counts.alias("matched"))
    )
    total = F.get("totals", "place")
    affected = F.zeroifnull(F.get("matched", "place"))
    return (
        lookup_join(notices, match_counts, ["pattern"])
        .withColumn("totals", recent.select(window_counts).scalar())
        .select("*", F.posexplode(F.lit(list(windows))).alias("place", "window_days"))
        .select(
            "bcr_id",
            "window_days",
            total.alias("total_queries"),
            affected.alias("affected_queries"),
            F.zeroifnull(percent(affected, total)).alias("affected_pct"),
        )
    )


def aggregate_daily_matches(notices: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate the match count, failure count and latest start time by pattern and date."""
    return (
        _match_patterns(history, notices)
        .groupBy("pattern", to_calendar_date("start_time").alias("query_date"))
        .agg(
            F.count("*").alias("affected_queries"),
            F.count_if(has_failed()).alias("failed_queries"),
            F.max("start_time").alias("last_seen"),
        )
    )


def _error_aggregates(side: str, in_period: Column) -> list[Column]:
    """Build error aggregates over :func:`aggregate_daily_matches` for the period before or after enforcement."""
    match_count = F.zeroifnull(F.sum(F.when(in_period, F.col("affected_queries"))))
    error_count = F.zeroifnull(F.sum(F.when(in_period, F.col("failed_queries"))))
    rate = percent(error_count, match_count)
    return [
        match_count.alias(f"queries_{side}"),
        error_count.alias(f"errors_{side}"),
        rate.alias(f"rate_{side}_pct"),
    ]


def _filter_by_dates(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter the history to the given dates.

    The date range is pushed down to the scan. The broadcast stays small because it has at most one row per day.
    """
    start_date, end_date = dates.select(
        F.min("query_date").cast("string"), (F.max("query_date") + 1).cast("string")
    ).first()
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (start_date, end_date))
    in_range = history.filter(
        (F.col("start_time") >= start) & (F.col("start_time") < end)
    )
    return in_range.join(
        F.broadcast(dates.distinct()),
        to_calendar_date("start_time") == F.col("query_date"),
    ).drop("query_date")


def compare_enforcement_error_rates(
    registry: DataFrame, queries: DataFrame, history: DataFrame, today: date, days: int
) -> DataFrame:
    """Compare error rates of each enforced notice's matching statements ``days`` days before and after enforcement.

    The enforcement date itself belongs to the after period.
    """
    enforcement_dates = (
        with_countdown(registry, today)
        .filter(F.col("days_to_ebd") <= 0)
        .select("bcr_id", "ebd_date")
    )
    enforced_notices = materialize(
        get_monitored_notices(queries).join(enforcement_dates, "bcr_id"),
        "enforced-notices",
    )
    date_range = F.sequence(
        F.date_sub("ebd_date", days), F.date_add("ebd_date", days - 1)
    )
    date_spine = (
        enforced_notices.select("pattern", "ebd_date")
        .distinct()
        .withColumn("query_date", F.explode(date_range))
    )
    is_before = F.col("query_date") < F.col("ebd_date")
    matches = aggregate_daily_matches(
        enforced_notices, _filter_by_dates(history, date_spine.select("query_date"))
    )
    error_rates = (
        date_spine.join(matches, ["pattern", "query_date"], "left")
        .groupBy("pattern", "ebd_date")
        .agg(
            *_error_aggregates("before", is_before),
            *_error_aggregates("after", ~is_before),
        )
    )
    return lookup_join(enforced_notices, error_rates, ["pattern", "ebd_date"]).drop(
        "pattern"
    )


def rank_by_exposure(
    urgent_notices: DataFrame,
    queries: DataFrame,
    history: DataFrame,
    today: date,
    days: int,
) -> DataFrame:
    """Rank each bundle's urgent notices by affected statement count, which is null for notices without a pattern."""
    columns = ("bcr_id", "bundle_id", "effective_impact", "days_to_ebd")
    # Materialize the urgent notices first so that only their patterns are matched against the history.
    urgent_notices = materialize(
        urgent_notices.select(*columns).join(
            get_monitored_notices(queries), "bcr_id", "left"
        ),
        "urgent-notices",
    )
    counts = _count_matches(find_recent_matches(urgent_notices, history, today, days))
    count = F.when(F.col("pattern").isNotNull(), F.zeroifnull("affected_count"))
    notice_counts = lookup_join(urgent_notices, counts, ["pattern"]).select(
        *columns, count.alias("affected_count")
    )
    order = [
        F.desc_nulls_last("affected_count"),
        F.desc(F.col("effective_impact") == "High"),
        F.asc("bcr_id"),
    ]
    return add_row_number(notice_counts, ["bundle_id"], order, "rank_no")
