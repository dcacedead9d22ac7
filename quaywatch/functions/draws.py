"""Deterministic pseudo-random values.

``rand(seed)`` depends on how rows are partitioned. These helpers hash the row id instead, so a seed produces the same
table on any cluster and after any task retry.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_STEPS = 2**53


@dataclass(frozen=True)
class RandomStreams:
    """Independent uniform random streams derived from a row id column. Each stream is identified by name."""

    row_id: str
    seed: int

    def between(self, name: str, low: int, high: int) -> Column:
        """Return a random bigint between ``low`` and ``high``, inclusive."""
        return (
            F.pmod(
                F.xxhash64(F.lit(self.seed), self.row_id, F.lit(name)),
                F.lit(high - low + 1),
            )
            + low
        )

    def percentage(self, name: str) -> Column:
        """Return a random double in the range (0, 100]."""
        return self.between(name, 1, _DOUBLE_STEPS) * (100 / _DOUBLE_STEPS)


def round_robin(row_id: Column, values: Sequence[str]) -> Column:
    """Assign values in round-robin order, starting with the first value at id 1."""
    return F.lit(list(values))[((row_id - 1) % len(values)).cast("int")]


def weighted_choice(percentage: Column, weights: Mapping[str, float]) -> Column:
    """Return the first name whose cumulative weight share reaches ``percentage``, falling back to the last name."""
    total = sum(weights.values())
    names = list(weights)
    branches = [
        F.when(percentage <= 100 * cumulative / total, name)
        for name, cumulative in zip(names[:-1], accumulate(weights.values()))
    ]
    return F.coalesce(*branches, F.lit(names[-1]))
