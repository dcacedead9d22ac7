"""LLM prompts for a notice's impact brief and detection query."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import descriptions
from quaywatch.functions.text import (
    default_if_empty,
    truncate_text,
    is_non_empty,
    concat_non_null,
)
from quaywatch.operators.spreading import repartition_for_parsing

# Prompt limits: excerpt length for descriptions without sections, and code examples per brief prompt.
MAX_EXCERPT_LENGTH = 1200
MAX_BRIEF_EXAMPLES = 4

# Impact brief fields and the prompt instruction for each.
BRIEF_FIELDS = {
    "PLAIN_ENGLISH": "what changes, for a reader who has not seen the notice",
    "AFFECTED_IF": "the usage that will behave differently",
    "SAFE_IF": "the circumstances in which nothing needs doing",
    "ACTION": "the next step for an affected team",
    "PRIORITY": "HIGH, MEDIUM or LOW",
    "DIAGNOSTIC": "any check that the notice itself suggests, else NONE",
}

_SECTION_LABELS = {
    "before_text": "Before the change",
    "after_text": "After the change",
    "what_to_do": "What you need to do",
}
_METADATA_COLUMNS = ("title", "category", "impact", "ebd")

_RELOAD_NOTE = (
    "\n\nThe stored description is site navigation, so it is left out;"
    " reload it with refetch_descriptions to get a fuller prompt."
)
_DETECTION_REQUEST = (
    "\n\nIf statement texts cannot reveal this change, name the catalog view that can."
    " Otherwise write a query over the last 7 days of query_history that finds the affected statements,"
    " and a count of affected against total queries."
)


def _prepare_prompt_inputs(notices: DataFrame) -> DataFrame:
    """Fill missing notice metadata with defaults, and extract description sections and code examples."""
    return repartition_for_parsing(notices).withColumns(
        {
            "title": default_if_empty("title", F.col("bcr_id")),
            "category": default_if_empty("category", ""),
            "impact": default_if_empty("effective_impact", "TBD"),
            "ebd": default_if_empty("ebd", "TBD"),
            **descriptions.extract_sections("description"),
            "code_examples": descriptions.code_examples("description"),
        }
    )


def _format_metadata() -> Column:
    template = "Notice: %s\nCategory: %s\nEnforced from: %s\nImpact: %s"
    return F.format_string(template, "title", "category", "ebd", "impact")


def build_brief_prompts(notices: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the impact brief prompt for each assessed notice, along with its inputs and ``passthrough_cols``."""
    sections_text = F.concat_ws(
        "\n\n",
        *(
            concat_non_null(f"{label}: ", F.col(name))
            for name, label in _SECTION_LABELS.items()
        ),
    )
    context = (
        F.when(is_non_empty("before_text") | is_non_empty("after_text"), sections_text)
        .when(
            descriptions.is_usable("description"),
            truncate_text("description", MAX_EXCERPT_LENGTH),
        )
        .otherwise(F.col("title"))
    )
    examples = F.array_join(F.slice("code_examples", 1, MAX_BRIEF_EXAMPLES), "\n")
    prompt = concat_non_null(
        "Write an impact brief on this change to our data warehouse for the teams that use it.\n\n",
        _format_metadata(),
        "\n\n",
        F.col("context"),
        F.when(
            is_non_empty("examples"),
            concat_non_null("\n\nCode from the notice:\n", F.col("examples")),
        ),
        "\n\nUse only what the notice says. Reply with one 'KEY: value' line for each of these keys:\n",
        "\n".join(f"{key}: {instruction}" for key, instruction in BRIEF_FIELDS.items()),
    )
    return (
        _prepare_prompt_inputs(notices)
        .withColumns({"context": context, "examples": examples})
        .select(
            "bcr_id",
            *_METADATA_COLUMNS,
            "context",
            "examples",
            prompt.alias("prompt"),
            *passthrough_cols,
        )
    )


def build_detection_prompts(notices: DataFrame) -> DataFrame:
    """Return the detection query prompt for each assessed notice, along with a summary of the available inputs."""
    extra_kind = (
        F.when(F.size("code_examples") > 0, "examples")
        .when(is_non_empty("before_text"), "none")
        .when(descriptions.is_polluted("description"), "reload_note")
        .when(is_non_empty("description"), "description")
        .otherwise("none")
    )
    numbered_examples = F.transform(
        "code_examples",
        lambda code, index: concat_non_null("\n\nExample ", index + 1, ":\n", code),
    )
    extra_text_by_kind = {
        "examples": F.array_join(numbered_examples, ""),
        "description": concat_non_null(
            "\n\nThe notice says:\n", truncate_text("description", MAX_EXCERPT_LENGTH)
        ),
        "reload_note": F.lit(_RELOAD_NOTE),
    }
    prompt = concat_non_null(
        "Help us find out whether our statements depend on behaviour that is about to change.\n\n",
        _format_metadata(),
        *(
            F.when(is_non_empty(name), concat_non_null(f"\n\n{label}:\n", F.col(name)))
            for name, label in _SECTION_LABELS.items()
        ),
        *(
            F.when(F.col("extra_kind") == kind, text)
            for kind, text in extra_text_by_kind.items()
        ),
        _DETECTION_REQUEST,
    )
    return (
        _prepare_prompt_inputs(notices)
        .withColumn("extra_kind", extra_kind)
        .select(
            "bcr_id",
            *_METADATA_COLUMNS,
            sum(is_non_empty(name).cast("int") for name in _SECTION_LABELS).alias(
                "section_count"
            ),
            F.size("code_examples").alias("example_count"),
            "extra_kind",
            prompt.alias("prompt"),
        )
    )
