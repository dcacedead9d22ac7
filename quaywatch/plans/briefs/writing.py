"""Generation, storage and parsing of LLM impact briefs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.descriptions import is_polluted
from quaywatch.functions.replies import reply_fields
from quaywatch.functions.text import default_if_empty, parse_json
from quaywatch.plans.briefs.prompts import build_brief_prompts
from quaywatch.plans.notices.events import get_notice_events, get_latest_events
from quaywatch.plans.review.views import join_assessments
from quaywatch.sources.schemas import ASSESSMENTS, REGISTRY
from quaywatch.sources.store import Store

ATTEMPTS_TABLE = "brief_attempts"

# Takes a DataFrame with ``bcr_id`` and ``prompt``, and adds ``reply`` and ``failure`` columns.
Responder = Callable[[DataFrame], DataFrame]


def recorded_replies(prompts: DataFrame, events: DataFrame) -> DataFrame:
    """Left-join each prompt to the latest reply recorded for its notice in the event log."""
    latest_replies = get_latest_events(
        get_notice_events(events, "brief_reply"), "bcr_id"
    )
    with_replies = prompts.join(
        latest_replies.select("bcr_id", "event_id", F.col("payload").alias("reply")),
        "bcr_id",
        "left",
    )
    failure = F.when(F.isnull("event_id"), "no reply was recorded").when(
        F.isnull("reply"), "the call failed"
    )
    return with_replies.withColumn("failure", failure).drop("event_id")


def explode_reply_fields(events: DataFrame) -> DataFrame:
    """Deduplicate recorded replies and explode them into one row per reply and field."""
    replies = (
        get_notice_events(events, "brief_reply")
        .filter(F.isnotnull("payload"))
        .select("event_id", "bcr_id", "payload")
    )
    fields = replies.distinct().select(
        "*", F.explode(reply_fields("payload")).alias("field_name", "field_value")
    )
    return fields.select("event_id", "field_name", "bcr_id", "field_value")


def write_briefs(
    store: Store, responder: Responder, rewrite: bool = False
) -> DataFrame:
    """Generate and upsert briefs for notices with a clean description, skipping existing briefs unless ``rewrite``.

    Returns this run's attempts. They are appended to ``brief_attempts`` with their prompt, reply and failure before
    use, so downstream actions do not call the model again. A brief is only saved to an existing assessment; missing
    assessments are not created.
    """
    assessments = store.read(ASSESSMENTS)
    is_clean = F.col("description").isNotNull() & ~is_polluted("description")
    needs_brief = F.lit(rewrite) | F.col("coe_brief").isNull()
    candidates = join_assessments(store.read(REGISTRY), assessments).filter(
        is_clean & needs_brief
    )
    with_replies = responder(
        build_brief_prompts(candidates, "assessment_id").select(
            "bcr_id", "assessment_id", "prompt"
        )
    )
    outcome = (
        F.when(F.col("reply").isNull(), "failed")
        .when(F.size("fields") == 0, "empty")
        .when(F.col("assessment_id").isNull(), "no_assessment")
        .otherwise("saved")
    )
    attempts = with_replies.withColumn(
        "fields", reply_fields(default_if_empty("reply", ""))
    ).select(
        "bcr_id",
        outcome.alias("outcome"),
        F.size("fields").alias("field_count"),
        F.try_element_at("fields", F.lit("PRIORITY")).alias("priority"),
        F.when(outcome == "saved", F.to_json("fields")).alias("coe_brief"),
        "prompt",
        "reply",
        "failure",
    )
    with store.transaction():
        attempts = store.append(ATTEMPTS_TABLE, attempts)
        briefs = attempts.filter(F.col("outcome") == "saved").select(
            "bcr_id", "coe_brief"
        )
        store.upsert(ASSESSMENTS, assessments.drop("coe_brief").join(briefs, "bcr_id"))
    return attempts


def parse_briefs(assessments: DataFrame) -> DataFrame:
    """Parse stored briefs into columns, keeping only JSON objects with at least one key."""

    def get_field(key: str) -> Column:
        """Return the value for ``key``. Duplicate keys resolve to the last value, as in most JSON parsers."""
        return F.try_element_at(
            F.filter("entries", lambda entry: entry["key"] == key), F.lit(-1)
        )["value"]

    parsed_entries = F.map_entries(parse_json("coe_brief", "map<string,string>"))
    # Explode an array of zero or one briefs so the JSON is parsed once; a row filter would parse it again.
    briefs = F.filter(F.array(parsed_entries), lambda entries: F.size(entries) > 0)
    return assessments.withColumn("entries", F.explode(briefs)).select(
        "bcr_id",
        get_field("PLAIN_ENGLISH").alias("plain_english"),
        get_field("AFFECTED_IF").alias("affected_if"),
        get_field("SAFE_IF").alias("safe_if"),
        get_field("ACTION").alias("recommended_action"),
        default_if_empty(F.upper(get_field("PRIORITY")), "TBD").alias("priority"),
        F.when(
            ~F.upper(get_field("DIAGNOSTIC")).isin("", "NONE"), get_field("DIAGNOSTIC")
        ).alias("diagnostic"),
    )
