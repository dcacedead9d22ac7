"""Serving query types and their weights in the workload mix."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.draws import weighted_choice

POINT_LOOKUP = "POINT_LOOKUP"
PORTFOLIO_AGG = "PORTFOLIO_AGG"
DEFAULT_WEIGHTS = {POINT_LOOKUP: 70, PORTFOLIO_AGG: 30}

Weights = Mapping[str, float | None]


def build_query_mix(
    weights: Weights = DEFAULT_WEIGHTS, point_lookups_only: bool = False
) -> dict[str, float]:
    """Validate and return the weights of the eligible query types, in order. A weight of None defaults to 1."""
    if unknown := set(weights) - set(DEFAULT_WEIGHTS):
        raise ValueError(f"unknown query types: {sorted(unknown)}")
    mix = {
        query_type: 1 if weight is None else weight
        for query_type, weight in weights.items()
    }
    if any(weight < 0 for weight in mix.values()):
        raise ValueError("query weights cannot be negative")
    mix = {
        query_type: weight
        for query_type, weight in mix.items()
        if weight and (query_type == POINT_LOOKUP or not point_lookups_only)
    }
    if not mix:
        raise ValueError("these weights and this mode leave no query to choose")
    return mix


def with_query_type(requests: DataFrame, mix: Mapping[str, float]) -> DataFrame:
    """Add ``query_type`` by weighted choice, using each request's ``mix_draw`` (0 to 100)."""
    return requests.withColumn("query_type", weighted_choice(F.col("mix_draw"), mix))
