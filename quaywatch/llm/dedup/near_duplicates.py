"""Group near-duplicate documents into connected components of similar SimHash fingerprints.

Fingerprints are deduplicated before the search, so a group's search cost depends only on its distinct texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.dedup.components import find_connected_components
from quaywatch.llm.dedup.fingerprints import simhash
from quaywatch.llm.dedup.pivots import group_by_hamming_distance
from quaywatch.operators.joins import lookup_join
from quaywatch.operators.ranking import first_per_group
from quaywatch.sources.workspace import materialize


def _cluster_fingerprints(
    fingerprints: DataFrame, sort_key: Column | str, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum sort key (``first``) and its ``component`` label."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    components = find_connected_components(
        group_by_hamming_distance(distinct.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "component")
    return distinct.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Fingerprints cover the full text and are connected if they differ in at most ``max_distance`` bits. Null, empty and
    blank texts have fingerprint 0 and are matched like any other. Rows with a null id are also grouped; a group with
    only null ids has a null ``component_id``. Duplicate rows are preserved, and empty input produces an empty result.
    Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash(shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    components = materialize(
        _cluster_fingerprints(fingerprints, "doc_id", max_distance),
        "fingerprint-components",
    )
    component_ids = components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    component_lookup = lookup_join(components, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, component_lookup, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text. Among rows with
    the same id and text, the choice is arbitrary.
    """
    key_exprs = {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")}
    key_columns = [column.alias(name) for name, column in key_exprs.items()]
    fingerprints = docs.select(
        "doc_id", *key_columns, simhash(shingle_words).alias("fingerprint")
    )
    components = _cluster_fingerprints(
        fingerprints,
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *key_exprs),
        max_distance,
    )
    representatives = (
        components.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    distinct_rows = first_per_group(
        docs.select(F.struct("*").alias("row"), *key_columns),
        list(key_exprs),
        ["id_hash"],
    )
    return distinct_rows.join(representatives, list(key_exprs)).select("row.*")
