"""Detect which license templates a document matches, and where, without a shuffle.

Each template is aligned with a window around every occurrence of its first keyword. Using a window instead of the whole
document keeps a notice's words unique and prevents distant words from counting towards its coverage.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.arrays import apply_text_udf
from quaywatch.llm.licenses.patience import align
from quaywatch.llm.licenses.templates import TEMPLATES, Template
from quaywatch.llm.spans import remove_overlapping_spans
from quaywatch.llm.words import TokenizedTexts, normalize_texts, split_words, word_spans

_NOTICES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, end: long>>"
)

# How much longer than its template a notice may be on each side of the keyword: a scale factor plus extra words.
_STRETCH, _SLACK_WORDS = 1.5, 4


class _Notice(NamedTuple):
    start: int
    end: int
    license: str
    coverage: float
    evidence: int


@dataclass(frozen=True)
class _TokenizedTemplate:
    """A license template split into normalized words."""

    license: str
    words: list[str]
    key_words: list[str]

    def windows(
        self, words: TokenizedTexts, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the search windows around ``seeds``, the positions of the first keyword."""
        before = self.words.index(self.key_words[0])
        after = len(self.words) - before
        starts = np.maximum(
            seeds - int(_STRETCH * before) - _SLACK_WORDS,
            words.bounds[words.owners[seeds]],
        )
        ends = np.minimum(
            seeds + int(_STRETCH * after) + _SLACK_WORDS,
            words.bounds[words.owners[seeds] + 1],
        )
        if self.words.count(self.key_words[0]) > 1:
            return starts, ends
        # Clip each window at adjacent occurrences of the keyword, since they belong to other notices.
        return np.maximum(starts, np.append(0, seeds[:-1] + 1)), np.minimum(
            ends, np.append(seeds[1:], ends[-1])
        )


def _tokenize_template(template: Template) -> _TokenizedTemplate:
    text, keywords = normalize_texts(
        pa.array([template.text, template.key_words], pa.large_string())
    ).to_pylist()
    tokenized = _TokenizedTemplate(template.license, text.split(), keywords.split())
    if not tokenized.key_words or not set(tokenized.key_words) <= set(tokenized.words):
        raise ValueError(
            f"a template of {template.license} needs key words that occur in its text"
        )
    return tokenized


def _iter_template_matches(
    words: TokenizedTexts, templates: Sequence[_TokenizedTemplate], min_coverage: float
) -> Iterator[_Notice]:
    """Yield a notice for each window that matches a template, with start and end as word offsets into the batch."""
    word_to_id = {
        word: word_id
        for word_id, word in enumerate(
            {word for template in templates for word in template.words}
        )
    }
    vocab_ids = (
        pc.index_in(words.vocabulary, pa.array(list(word_to_id), pa.large_string()))
        .fill_null(-1)
        .to_numpy()
    )
    positions = np.flatnonzero((vocab_ids >= 0)[words.codes])
    word_ids = vocab_ids[words.codes[positions]]
    for template in templates:
        seeds = positions[word_ids == word_to_id[template.key_words[0]]]
        if not len(seeds):
            continue
        starts, ends = template.windows(words, seeds)
        hits = positions[
            np.isin(word_ids, [word_to_id[word] for word in template.words])
        ]
        is_candidate = (
            np.searchsorted(hits, ends) - np.searchsorted(hits, starts)
        ) / len(template.words) >= min_coverage
        for start, end in zip(
            starts[is_candidate].tolist(), ends[is_candidate].tolist()
        ):
            pairs = align(words.between(start, end), template.words)
            coverage = len(pairs) / len(template.words)
            num_missing = len(template.words) - len(pairs)
            if coverage >= min_coverage and {
                template.words[pos] for _, pos in pairs
            } >= set(template.key_words):
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                yield _Notice(
                    first,
                    last + 1,
                    template.license,
                    coverage,
                    len(pairs) - num_missing,
                )


def _find_notices(
    texts: pa.LargeStringArray,
    templates: Sequence[_TokenizedTemplate],
    min_coverage: float,
) -> list[list[tuple]]:
    def rank_notices(notices: Iterator[_Notice]) -> list[_Notice]:
        return sorted(notices, key=lambda notice: (-notice.evidence, notice))

    normalized_texts = normalize_texts(texts)
    words = split_words(normalized_texts)
    notices_by_text = defaultdict(list)
    for notice in rank_notices(
        remove_overlapping_spans(
            rank_notices(_iter_template_matches(words, templates, min_coverage))
        )
    ):
        notices_by_text[words.owners[notice.start]].append(notice)
    results = [[] for _ in range(len(texts))]
    for text_index, notices in notices_by_text.items():
        spans, offset = (
            word_spans(normalized_texts[text_index].as_py()),
            words.bounds[text_index],
        )
        results[text_index] = [
            (
                notice.license,
                notice.coverage,
                spans[notice.start - offset][0],
                spans[notice.end - offset - 1][1],
            )
            for notice in notices
        ]
    return results


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each document's ``doc_id``, the ``license`` and ``coverage`` of its best notice, and all its ``notices``.

    A notice is a text span that aligns with at least ``min_coverage`` of a template's words and all of its keywords,
    ignoring case and punctuation. Its ``start`` and ``end`` are zero-based character offsets. Notices are ranked by
    aligned minus missing word count, with ties going to the earliest; when notices overlap, only the higher-ranked one
    is kept. Texts without a notice, including null and empty texts, get a null license, coverage 0 and an empty list.

    Texts are searched in full. Every input row produces one output row regardless of its id, and empty input produces
    an empty result. Other columns are ignored.
    """
    tokenized_templates = [_tokenize_template(template) for template in templates]
    notices = apply_text_udf(
        lambda texts: _find_notices(texts, tokenized_templates, min_coverage),
        _NOTICES_SCHEMA,
    )
    best = F.get("notices", 0)
    return docs.select("doc_id", F.explode(F.array(notices)).alias("notices")).select(
        "doc_id",
        best["license"].alias("license"),
        F.zeroifnull(best["coverage"]).alias("coverage"),
        "notices",
    )
