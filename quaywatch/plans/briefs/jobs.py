"""Entry points for notice texts, prompts and impact briefs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.functions import descriptions
from quaywatch.operators.generation import TextGenerator, generated_replies
from quaywatch.operators.spreading import repartition_for_parsing
from quaywatch.plans.briefs import prompts, writing
from quaywatch.plans.review.jobs import registry_view
from quaywatch.sources.schemas import ASSESSMENTS, REGISTRY
from quaywatch.sources.store import read_current_table, open_store
from quaywatch.sources.tables import read_table


def _read_descriptions(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    return repartition_for_parsing(
        read_current_table(spark, data_dir, REGISTRY, store_dir).select(
            "bcr_id", "description"
        )
    )


def _explode_with_position(
    registry: DataFrame, array_col: Column, position_col: str, name: str
) -> DataFrame:
    """Explode an array into one row per notice and element, with a 1-based position."""
    return registry.select(
        "bcr_id", F.posexplode(array_col).alias(position_col, name)
    ).withColumn(position_col, F.col(position_col) + 1)


def description_quality(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag stored descriptions that are missing or contain site navigation instead of content."""
    with_quality = _read_descriptions(spark, data_dir, store_dir).withColumn(
        "quality", descriptions.assess_quality("description")
    )
    return with_quality.select("bcr_id", "quality.*")


def notice_sections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split each description into its before, after and what-to-do sections."""
    sections = descriptions.extract_sections("description")
    return (
        _read_descriptions(spark, data_dir, store_dir)
        .withColumns(sections)
        .select("bcr_id", *sections)
    )


def notice_code_examples(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract the code examples from each description, regardless of markup style."""
    registry = _read_descriptions(spark, data_dir, store_dir)
    return _explode_with_position(
        registry, descriptions.code_examples("description"), "example_no", "code"
    )


def sql_function_mentions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the SQL features mentioned in each notice's guidance, as hints for detection."""
    registry = _read_descriptions(spark, data_dir, store_dir)
    return _explode_with_position(
        registry, descriptions.sql_mentions("description"), "mention_no", "mention"
    )


def brief_prompts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build an LLM prompt requesting an impact brief for each notice."""
    return prompts.build_brief_prompts(registry_view(spark, data_dir, store_dir))


def detection_prompts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build an LLM prompt requesting a detection query for each notice."""
    return prompts.build_detection_prompts(registry_view(spark, data_dir, store_dir))


def parse_brief_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse recorded LLM replies into named fields."""
    return writing.explode_reply_fields(read_table(spark, data_dir, "notice_events"))


def stored_brief_fields(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the stored impact briefs into columns, skipping malformed ones."""
    return writing.parse_briefs(
        read_current_table(spark, data_dir, ASSESSMENTS, store_dir)
    )


def generate_missing_briefs(
    spark: SparkSession,
    data_dir: str,
    generator: TextGenerator | None = None,
    calls_per_task: int = 1,
    rewrite: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Generate and store missing impact briefs for notices with a clean description, and report each outcome.

    ``generator`` maps a prompt to a reply and runs on the executors. If omitted, the replies recorded in the event log
    are used. Set ``rewrite`` to regenerate existing briefs as well.
    """
    if generator is None:
        responder = partial(
            writing.recorded_replies,
            events=read_table(spark, data_dir, "notice_events"),
        )
    else:
        responder = partial(
            generated_replies, generator=generator, calls_per_task=calls_per_task
        )
    attempts = writing.write_briefs(
        open_store(spark, store_dir, data_dir, REGISTRY, ASSESSMENTS),
        responder,
        rewrite,
    )
    return attempts.select("bcr_id", "outcome", "field_count", "priority", "coe_brief")
