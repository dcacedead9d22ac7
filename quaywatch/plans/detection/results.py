"""Record and retrieve the results of scheduled and manual detection runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.dates import timestamp_ntz_lit
from quaywatch.functions.text import trim_to_null
from quaywatch.operators.merges import find_new_rows, align_to_schema
from quaywatch.operators.ranking import top_k_per_group
from quaywatch.plans.detection import exposure
from quaywatch.plans.detection.saved_queries import LOOKBACK_WINDOWS, replace_lookback
from quaywatch.plans.notices.events import get_notice_events
from quaywatch.sources.schemas import DETECTION_QUERIES, DETECTION_RESULTS
from quaywatch.sources.store import Store
from quaywatch.sources.workspace import cached

HISTORY_ROWS = 20


def record_run(
    store: Store, history: DataFrame, now: datetime, user: str, days: int
) -> DataFrame:
    """Run every saved pattern over the lookback window, append one result per notice, and return the appended rows."""
    if days not in LOOKBACK_WINDOWS:
        raise ValueError(f"the window is one of {LOOKBACK_WINDOWS} days, not {days}")
    notices = exposure.get_monitored_notices(
        store.read(DETECTION_QUERIES), "detection_sql"
    )
    audit_columns = {
        "run_at": timestamp_ntz_lit(now),
        "run_by": F.lit(user),
        "detection_sql": replace_lookback("detection_sql", days),
    }
    # Cache the matches: they are expensive to compute and feed both the counts and the summary examples.
    with cached(
        exposure.select_example_columns(
            exposure.find_recent_matches(notices, history, now.date(), days)
        )
    ) as examples:
        results = exposure.summarize_findings(notices, examples, days).withColumns(
            audit_columns
        )
        return store.append(
            DETECTION_RESULTS, align_to_schema(store.read(DETECTION_RESULTS), results)
        )


def record_saved_results(store: Store, events: DataFrame) -> None:
    """Append the results of manual runs that are not already logged."""
    manual_results = (
        get_notice_events(events, "save_result")
        .filter(F.col("bcr_id").isNotNull())
        .select(
            "event_id",
            "bcr_id",
            F.col("occurred_at").alias("run_at"),
            F.col("actor").alias("run_by"),
            F.zeroifnull("detection.affected_count").alias("affected_count"),
            trim_to_null("detection.note").alias("notes"),
            F.col("payload").alias("detection_sql"),
        )
        .distinct()
    )
    existing = store.read(DETECTION_RESULTS)
    store.append(
        DETECTION_RESULTS,
        align_to_schema(
            existing, find_new_rows(existing, manual_results, ["event_id"])
        ),
    )


def backfill_scheduled_run(
    store: Store, history: DataFrame, run_at: datetime, user: str, days: int
) -> None:
    """Record a scheduled run over the history visible as of ``run_at``, unless the run is already logged."""
    is_this_run = (
        F.col("event_id").isNull()
        & (F.col("run_at") == timestamp_ntz_lit(run_at))
        & (F.col("run_by") == user)
    )
    if store.read(DETECTION_RESULTS).filter(is_this_run).isEmpty():
        record_run(
            store,
            history.filter(F.col("visible_at") <= timestamp_ntz_lit(run_at)),
            run_at,
            user,
            days,
        )


def get_latest_results(results: DataFrame, k: int = HISTORY_ROWS) -> DataFrame:
    """Return the ``k`` latest results per notice with their verdicts. Scheduled runs sort first on timestamp ties."""
    verdict = (
        F.when(F.col("affected_count") > 0, "affected")
        .otherwise("unaffected")
        .alias("verdict")
    )
    latest = top_k_per_group(
        results,
        ["bcr_id"],
        [F.desc("run_at"), F.desc_nulls_first("event_id")],
        k,
        "run_no",
    )
    text_columns = ("signal_summary", "notes", "detection_sql")
    return latest.select(
        "event_id",
        "bcr_id",
        "run_no",
        "run_at",
        "run_by",
        "affected_count",
        verdict,
        *text_columns,
    )


def get_latest_saved_results(results: DataFrame, k: int = HISTORY_ROWS) -> DataFrame:
    """Return the ``k`` latest manual run results per notice."""
    return get_latest_results(results.filter(F.col("event_id").isNotNull()), k).drop(
        "signal_summary"
    )
