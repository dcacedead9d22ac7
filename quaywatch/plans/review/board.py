"""Enforcement countdowns, review progress and alerts for each bundle."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.dates import urgency_band, written_date
from quaywatch.functions.numbers import int_divide
from quaywatch.functions.text import trim_to_null
from quaywatch.operators.joins import lookup_join
from quaywatch.plans.notices.bundles import is_bundled
from quaywatch.plans.review.assessments import (
    ACTION_REQUIRED,
    CONFIRMED_SAFE,
    NOT_STARTED,
)
from quaywatch.plans.review.views import NOTICE_ORDER

ALERT_DAYS = 30

_DATE_COLUMNS = ("dbd", "ebd", "ge")
_ALERT_IMPACTS = ("High", "Medium")


def _is_unreviewed() -> Column:
    return F.col("nonprod_status").isin(NOT_STARTED, "")


def _is_in_alert_window() -> Column:
    return F.col("days_to_ebd").between(0, ALERT_DAYS)


def with_countdown(df: DataFrame, today: date) -> DataFrame:
    """Add ``ebd_date``, ``days_to_ebd`` and ``ebd_band``, derived from the free-text ``ebd`` column."""
    return (
        df.withColumn("ebd_date", written_date("ebd"))
        .withColumn("days_to_ebd", F.datediff("ebd_date", F.lit(today)))
        .withColumn("ebd_band", urgency_band(F.col("days_to_ebd")))
    )


def _first_non_blank(name: str) -> Column:
    """Aggregate a column to its first non-blank value, ordered by ``NOTICE_ORDER`` with nulls last."""
    sort_keys = [
        expr for key in NOTICE_ORDER for expr in (F.col(key).isNull(), F.col(key))
    ]
    value = trim_to_null(name)
    return F.min(F.when(value.isNotNull(), F.struct(*sort_keys, value.alias("value"))))[
        "value"
    ].alias(name)


def _aggregate_bundle_metrics(
    bundles: DataFrame,
    notices: DataFrame,
    today: date,
    count_conditions: dict[str, Column],
) -> DataFrame:
    """Return each bundle with its dates, its countdown and the number of its notices matching each condition."""
    metrics = (
        notices.filter(is_bundled())
        .groupBy("bundle_id")
        .agg(
            *map(_first_non_blank, _DATE_COLUMNS),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    zero_filled_counts = {name: F.zeroifnull(name) for name in count_conditions}
    return with_countdown(
        bundles.join(metrics, "bundle_id", "left").withColumns(zero_filled_counts),
        today,
    )


def build_status_board(
    bundles: DataFrame, notices: DataFrame, today: date
) -> DataFrame:
    """Return dates, countdown, counts and review progress for each active bundle, including those without notices."""
    count_conditions = {
        "total": F.lit(True),
        "high": F.col("effective_impact") == "High",
        "action_required": F.col("nonprod_status") == ACTION_REQUIRED,
        "confirmed_safe": F.col("nonprod_status") == CONFIRMED_SAFE,
        "assessed": ~_is_unreviewed(),
    }
    progress = int_divide(F.col("assessed") * 100, F.greatest("total", F.lit(1))).cast(
        "int"
    )
    return _aggregate_bundle_metrics(bundles, notices, today, count_conditions).select(
        "bundle_id",
        "bundle_status",
        *_DATE_COLUMNS,
        "days_to_ebd",
        "ebd_band",
        *count_conditions,
        progress.alias("progress_pct")
    )


def get_urgent_notices(
    bundles: DataFrame, notices: DataFrame, today: date
) -> DataFrame:
    """Return unreviewed high- and medium-impact notices whose bundle will be enforced within 30 days."""
    upcoming_bundles = (
        _aggregate_bundle_metrics(bundles, notices, today, {})
        .filter(_is_in_alert_window())
        .select("bundle_id", "days_to_ebd")
    )
    unreviewed_notices = notices.filter(
        is_bundled()
        & _is_unreviewed()
        & F.col("effective_impact").isin(*_ALERT_IMPACTS)
    )
    return lookup_join(unreviewed_notices, upcoming_bundles, ["bundle_id"], "inner")


def build_alert(bundles: DataFrame, notices: DataFrame, today: date) -> DataFrame:
    """Return a single-row alert summary.

    Urgent notices (see :func:`get_urgent_notices`) take precedence over notices that require action.
    """
    count_conditions = {
        level.lower(): _is_unreviewed() & (F.col("effective_impact") == level)
        for level in _ALERT_IMPACTS
    }
    count_conditions["action_required"] = F.col("nonprod_status") == ACTION_REQUIRED
    high, medium = (
        F.zeroifnull(F.sum(F.when(_is_in_alert_window(), F.col(level.lower()))))
        for level in _ALERT_IMPACTS
    )
    action_required = F.zeroifnull(F.sum("action_required"))
    alert_type = (
        F.when(high + medium > 0, "urgent")
        .when(action_required > 0, "action_required")
        .otherwise("none")
    )
    return _aggregate_bundle_metrics(bundles, notices, today, count_conditions).agg(
        alert_type.alias("alert"),
        (high + medium).alias("urgent"),
        high.alias("high"),
        medium.alias("medium"),
        F.min(F.when(_is_in_alert_window(), F.col("days_to_ebd"))).alias(
            "nearest_days"
        ),
        action_required.alias("action_required"),
    )


def get_retired_bundles(bundles: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the bundles that have stored notices but are not among the active ``bundles``."""
    notice_counts = registry.groupBy("bundle_id").agg(
        F.count("*").alias("notice_count"), F.bool_or(is_bundled()).alias("is_bundle")
    )
    return (
        notice_counts.filter("is_bundle")
        .join(bundles, "bundle_id", "left_anti")
        .drop("is_bundle")
    )
