"""Overlap resolution for spans matched in a text."""

from bisect import bisect_left
from collections.abc import Iterable
from operator import itemgetter


def remove_overlapping_spans(spans_by_priority: Iterable[tuple]) -> list[tuple]:
    """Greedily select non-overlapping ``(start, end, ...)`` spans in input order and return them sorted by start."""
    selected = []
    for span in spans_by_priority:
        index = bisect_left(selected, span[1], key=itemgetter(0))
        if index == 0 or selected[index - 1][1] <= span[0]:
            selected.insert(index, span)
    return selected
