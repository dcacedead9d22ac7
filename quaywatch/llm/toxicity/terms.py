"""Term matching, and mining of terms that indicate toxicity.

A term is a normalised word or a stem: a prefix of three to seven letters followed by ``*``, which matches any longer
word with that prefix.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.arrays import MAX_BATCH_BYTES, apply_text_udf, iter_text_batches
from quaywatch.llm.sampling import downsample_near_duplicates
from quaywatch.llm.words import TokenizedTexts, normalize_texts, split_words
from quaywatch.operators.ranking import top_k_per_group
from quaywatch.sources.workspace import materialize

STEM_LENGTHS = range(3, 8)

_MIN_PRECISION = 0.5
_MAX_COUNT_PER_TEXT = 3
_CANDIDATES_PER_EXAMPLE = 3
_LOW_32_BITS_MASK = 2**32 - 1


class MinedTerms(NamedTuple):
    """Terms that ranked first in multiple toxic examples (``leading``) or often ranked near the top (``supporting``)."""

    leading: tuple[str, ...]
    supporting: tuple[str, ...]


def _iter_words_and_stems(words: pa.LargeStringArray) -> Iterator[pa.LargeStringArray]:
    """Yield the words, then their stems of each length. A stem is null unless the word is longer than the prefix."""
    yield words
    word_lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater(word_lengths, length),
            pc.utf8_replace_slice(words, length, 2**31, "*"),
            None,
        )


def find_term_hits(
    words: TokenizedTexts, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and term index of every match."""
    term_array = pa.array(terms, pa.large_string())
    term_lookup = np.column_stack(
        [
            pc.index_in(form, term_array).fill_null(-1)
            for form in _iter_words_and_stems(words.vocabulary)
        ]
    )
    positions = np.flatnonzero((term_lookup >= 0).any(axis=1)[words.codes])
    term_indices = term_lookup[words.codes[positions]]
    rows, columns = np.nonzero(term_indices >= 0)
    return positions[rows], term_indices[rows, columns]


def _count_terms(words: TokenizedTexts) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield terms and their counts. Each text contributes its distinct matching words, up to ``_MAX_COUNT_PER_TEXT``."""
    text_word_keys = pc.unique(words.owners << 32 | words.codes).to_numpy()
    for form in _iter_words_and_stems(words.vocabulary):
        terms = form.dictionary_encode(null_encoding="encode")
        pairs, pair_counts = pc.value_counts(
            text_word_keys & ~_LOW_32_BITS_MASK
            | terms.indices.to_numpy()[text_word_keys & _LOW_32_BITS_MASK]
        ).flatten()
        counts = np.bincount(
            pairs.to_numpy() & _LOW_32_BITS_MASK,
            np.minimum(pair_counts, _MAX_COUNT_PER_TEXT),
            len(terms.dictionary),
        )
        yield terms.dictionary.cast(pa.string()), counts.astype(np.int64)


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, label in ((batch, label) for batch in batches for label in (0, 1)):
        texts = (
            batch["text"]
            .filter(pc.equal(batch["label"], label))
            .cast(pa.large_string())
        )
        for text_batch in iter_text_batches(texts, 2 * MAX_BATCH_BYTES):
            for terms, counts in _count_terms(split_words(normalize_texts(text_batch))):
                yield pa.record_batch(
                    {"term": terms, "all": counts, "toxic": label * counts}
                )


def _distinct_words(texts: pa.LargeStringArray) -> list[list[str]]:
    return [list(set(text.split())) for text in normalize_texts(texts).to_pylist()]


def _expand_word_to_terms(word: Column) -> Column:
    stems = (
        F.when(F.length(word) > size, F.concat(word.substr(1, size), F.lit("*")))
        for size in STEM_LENGTHS
    )
    return F.array(word, *stems)


def _likelihood_gain(base_rate: float) -> Column:
    """Return the log-likelihood gain from using a term's own toxicity rate instead of the base rate."""

    def class_gain(count: Column, expected_rate: float) -> Column:
        return F.zeroifnull(count * F.ln(count / F.col("all") / expected_rate))

    return class_gain(F.col("toxic"), base_rate) + class_gain(
        F.col("all") - F.col("toxic"), 1 - base_rate
    )


def _score_candidate_terms(examples: DataFrame) -> DataFrame:
    """Return each ``term`` found mostly in toxic examples, with its score in ``merit``.

    A stem is kept only if it outranks every term that it covers.
    """
    counts = examples.mapInArrow(
        _count_by_label, "term string, all long, toxic long"
    ).filter(F.isnotnull("term"))
    totals = counts.groupBy("term").agg(
        F.sum("all").alias("all"), F.sum("toxic").alias("toxic")
    )
    base_rate = examples.select(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    # Break ties in favour of the most specific term, which matches the fewest other words.
    score = F.struct(
        _likelihood_gain(base_rate).alias("gain"),
        (~F.col("term").endswith("*")).alias("is_word"),
        F.length("term").alias("length"),
        "term",
    )
    return (
        totals.filter(
            F.col("toxic")
            >= F.greatest(F.lit(2), max(_MIN_PRECISION, base_rate) * F.col("all"))
        )
        .select(
            score.alias("merit"),
            F.explode(_expand_word_to_terms(F.col("term"))).alias("term"),
        )
        .groupBy("term")
        .agg(F.max("merit").alias("merit"))
        .filter(F.col("term") == F.col("merit.term"))
    )


def mine_terms(examples: DataFrame, max_terms: int) -> MinedTerms:
    """Mine at most ``max_terms`` terms that predict toxicity from distinct texts with a ``label``.

    Near-duplicates are downsampled to about one example, and each toxic example contributes only its top candidates.
    This excludes words that merely co-occur with an insult, however often that text is duplicated.
    """
    examples = materialize(downsample_near_duplicates(examples), "distinct-examples")
    words = examples.filter(F.col("label") == 1).select(
        F.xxhash64("text").alias("example"),
        apply_text_udf(_distinct_words, "array<string>").alias("words"),
    )
    best_term_per_word = (
        words.select("example", F.explode_outer("words").alias("word"))
        .withColumn("term", F.explode(_expand_word_to_terms(F.col("word"))))
        .join(_score_candidate_terms(examples), "term")
        .repartition("example")
        .groupBy("example", "word")
        .agg(F.max("merit").alias("merit"))
        .select("example", "merit")
        .distinct()
    )
    top_terms = (
        top_k_per_group(
            best_term_per_word, ["example"], [F.desc("merit")], _CANDIDATES_PER_EXAMPLE
        )
        .groupBy("merit.term")
        .agg(
            F.count_if(F.col("rank_no") == 1).alias("firsts"),
            F.count("*").alias("mentions"),
        )
        .select("term", (F.col("firsts") >= 2).alias("leads"), "mentions")
        .filter(F.col("leads") | (F.col("mentions") >= 4))
        .orderBy(F.desc("leads"), F.desc("mentions"), "term")
        .take(max_terms)
    )
    return MinedTerms(
        *(
            tuple(row.term for row in top_terms if row.leads == is_leading)
            for is_leading in (True, False)
        )
    )
