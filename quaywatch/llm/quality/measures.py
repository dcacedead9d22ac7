"""Text quality measures as column expressions. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaywatch.functions.text import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8


def extract_words(text: Column) -> Column:
    """Return the words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _count_chars_in_class(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _count_duplicates(values: Column) -> Column:
    return evaluate_once(
        values, lambda values: F.size(values) - F.size(F.array_distinct(values))
    )


def n_words(text: Column, words: Column) -> Column:
    """Count the words."""
    return F.size(words)


def word_chars(text: Column, words: Column) -> Column:
    """Count the code points across all words."""
    return F.length(F.concat_ws("", words))


def n_symbols(text: Column, words: Column) -> Column:
    """Count characters typical of markup and tables."""
    return _count_chars_in_class(text, "[#*$%&|<>]")


def n_shouted_words(text: Column, words: Column) -> Column:
    """Count runs of three or more uppercase letters."""
    return F.regexp_count(text, F.lit(r"\p{Lu}{3,}"))


def n_stutters(text: Column, words: Column) -> Column:
    """Count words that repeat the preceding word."""
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


def n_dup_lines(text: Column, words: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return _count_duplicates(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )


def n_repeat_words(text: Column, words: Column) -> Column:
    """Count words covered by a repeated 8-gram, including its first occurrence.

    Distinct hashes rule out repeats, so n-gram strings are only built and sorted for texts with duplicate hashes.
    """
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def equals_neighbour(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, equals_neighbour)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = F.transform(
            repeat_starts,
            lambda start, i: F.least(
                F.lit(WINDOW_WORDS), start - F.get(repeat_starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(
            _count_duplicates(
                F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
            )
            == 0,
            0,
        )
        .otherwise(
            evaluate_once(
                evaluate_once(
                    F.sort_array(F.transform(starts, build_ngram_struct)),
                    find_repeat_starts,
                ),
                count_covered_words,
            )
        )
    )
