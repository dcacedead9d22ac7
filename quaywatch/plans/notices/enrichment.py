"""Enrich stored notices with titles and descriptions from their documentation pages."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.markup import base_url
from quaywatch.functions.text import default_if_empty, is_non_empty
from quaywatch.operators.joins import lookup_join, bloom_prefilter
from quaywatch.plans.notices.bundles import is_bundled
from quaywatch.plans.notices.pages import get_readable_pages, extract_summaries
from quaywatch.sources.schemas import REGISTRY
from quaywatch.sources.store import Store

log = logging.getLogger(__name__)

PLACEHOLDER_PREFIX = "BCR-"
UPDATES_TABLE = "description_updates"


def is_candidate(force: bool = False) -> Column:
    """Match bundled notices that have a docs URL and, unless ``force`` is set, no description or a placeholder title."""
    is_eligible = is_bundled() & is_non_empty("docs_url")
    is_incomplete = ~is_non_empty("description") | F.col("title").startswith(
        PLACEHOLDER_PREFIX
    ).eqNullSafe(True)
    return is_eligible if force else is_eligible & is_incomplete


def build_page_updates(
    candidates: DataFrame, fetches: DataFrame, force: bool = False
) -> DataFrame:
    """Enrich candidates with page text, setting ``outcome`` to 'updated', or to 'skipped' if no text is found.

    An empty synopsis overwrites a description only when ``force`` is set. Pages that no candidate references are
    filtered out at scan time, and each remaining page is parsed once.
    """
    with_base_url = candidates.withColumn("base_url", base_url("docs_url"))
    pages = get_readable_pages(
        bloom_prefilter(fetches, [base_url("url")], with_base_url.select("base_url"))
    )
    summaries = extract_summaries(pages).withColumnRenamed("title", "page_title")
    has_text = is_non_empty("page_title") | is_non_empty("synopsis")
    use_synopsis = has_text if force else is_non_empty("synopsis")
    updated = lookup_join(with_base_url, summaries, ["base_url"]).withColumns(
        {
            "title": default_if_empty("page_title", F.col("title")),
            "description": F.when(use_synopsis, F.col("synopsis")).otherwise(
                F.col("description")
            ),
            "outcome": F.when(has_text, "updated").otherwise("skipped"),
        }
    )
    return updated.select(*candidates.columns, "outcome")


def backfill_notices(
    notices: DataFrame, fetches: DataFrame, condition: Column
) -> DataFrame:
    """Return all notices, applying :func:`build_page_updates` to incomplete ones that match ``condition``."""
    needs_backfill = condition & is_candidate()
    updated = build_page_updates(notices.filter(needs_backfill), fetches)
    return updated.unionByName(
        notices.filter(~needs_backfill), allowMissingColumns=True
    )


def enrich_registry(
    store: Store, fetches: DataFrame, force: bool = False, limit: int | None = None
) -> DataFrame:
    """Update the stored registry from fetched pages and return every notice's title, description and ``outcome``.

    ``limit`` caps the number of candidates processed, most recently fetched first. The latest run's candidates are
    persisted in the ``description_updates`` table.
    """
    registry = store.read(REGISTRY)
    candidates = registry.filter(is_candidate(force))
    if limit is not None:
        candidates = candidates.orderBy(
            F.desc_nulls_last("fetched_at"), "bcr_id"
        ).limit(limit)
    with store.transaction():
        updates = store.replace(
            UPDATES_TABLE, build_page_updates(candidates, fetches, force)
        )
        store.upsert(
            REGISTRY, updates.filter(F.col("outcome") == "updated").drop("outcome")
        )
    counts = updates.select(
        F.count_if(F.col("outcome") == "updated"), F.count("*")
    ).first()
    log.info("updated %d of %d candidate notices", *counts)
    notices = store.read(REGISTRY).select("bcr_id", "title", "description")
    return notices.join(updates.select("bcr_id", "outcome"), "bcr_id", "left").fillna(
        {"outcome": "not_selected"}
    )
