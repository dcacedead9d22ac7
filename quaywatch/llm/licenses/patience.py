"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Given pairs sorted by their first element, return a longest subsequence that also increases in the second."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _find_anchors(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the positions of a longest common subsequence of the words that occur exactly once in each input.

    If there are no such words, fall back to the first occurrence of each shared word.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    shared = text_counts.keys() & template_counts.keys()
    unique = {
        word for word in shared if text_counts[word] == template_counts[word] == 1
    }
    first_in_text, first_in_template = (
        dict(zip(words[::-1], range(len(words))[::-1])) for words in (text, template)
    )
    return longest_increasing_subsequence(
        sorted(
            (first_in_text[word], first_in_template[word]) for word in unique or shared
        )
    )


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (text, template) index pairs of matching words, increasing in both indices.

    Anchors are matched first and extended over adjacent equal words, then the remaining gaps are aligned the same way.
    A word that repeats in the full sequence may be unique within a gap and become an anchor there.
    """
    matches = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, end, template_start, template_end = gaps.pop()
        while (
            0 < start < end
            and template_start < template_end
            and text[start] == template[template_start]
        ):
            matches.append((start, template_start))
            start, template_start = start + 1, template_start + 1
        while (
            start < end < len(text)
            and template_start < template_end
            and text[end - 1] == template[template_end - 1]
        ):
            end, template_end = end - 1, template_end - 1
            matches.append((end, template_end))
        if anchors := _find_anchors(
            text[start:end], template[template_start:template_end]
        ):
            anchors = [
                (start + text_pos, template_start + template_pos)
                for text_pos, template_pos in anchors
            ]
            matches += anchors
            boundaries = [
                (start - 1, template_start - 1),
                *anchors,
                (end, template_end),
            ]
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in pairwise(boundaries)
            ]
    return sorted(matches)
