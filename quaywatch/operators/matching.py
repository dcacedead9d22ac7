"""Bulk matching of LIKE patterns against a text column.

Matching is case-insensitive and covers the whole string. ``%`` matches any substring, ``_`` matches any single
character, and there is no escape character. A match must contain the pattern's literal substrings, so LIKE is only
evaluated on candidates found to contain one of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.text import all_matches, like_literals
from quaywatch.operators.joins import lookup_join
from quaywatch.operators.ranking import first_per_group
from quaywatch.operators.spreading import repartition_for_parsing
from quaywatch.sources.workspace import materialize

MAX_INLINE_PATTERNS = 1000

# Each pattern is indexed by a literal n-gram, using the first of these lengths for which it has one.
_NGRAM_LENGTHS = (4, 1, 0)


def pattern_key(match_pattern: Column | str) -> Column:
    """Lowercase a pattern for case-insensitive comparison and alias it as ``pattern``."""
    return F.lower(match_pattern).alias("pattern")


def matching_rows(
    rows: DataFrame,
    text: str,
    row_id: str,
    patterns: DataFrame,
    max_inline: int = MAX_INLINE_PATTERNS,
) -> DataFrame:
    """Return each row once per distinct pattern that its ``text`` matches, adding a ``pattern`` column.

    ``patterns`` must have a :func:`pattern_key` column and ``row_id`` must be unique. Up to ``max_inline`` patterns are
    inlined into the scan, avoiding a shuffle. Larger sets use an n-gram index to avoid testing every row-pattern pair.
    """
    distinct_patterns = (
        patterns.select("pattern").filter(F.col("pattern").isNotNull()).distinct()
    )
    texts = repartition_for_parsing(rows.filter(F.col(text).isNotNull())).withColumn(
        "_text", F.lower(text)
    )
    inline_patterns = sorted(
        row.pattern for row in distinct_patterns.take(max_inline + 1)
    )
    candidates = (
        _find_candidates_by_scan(texts, inline_patterns)
        if len(inline_patterns) <= max_inline
        else _find_candidates_by_index(texts, row_id, distinct_patterns)
    )
    escaped_pattern = F.replace("pattern", F.lit("\\"), F.lit("\\\\"))
    return candidates.filter(F.like("_text", escaped_pattern)).select(
        *rows.columns, "pattern"
    )


def _find_candidates_by_scan(texts: DataFrame, patterns: list[str]) -> DataFrame:
    """Pair each text with the patterns whose longest literal it contains.

    The explode compiles to a tight loop. One expression per pattern would exceed the JVM's JIT method size limit.
    """
    longest_literals = F.lit(
        [max(like_literals(pattern), key=len) for pattern in patterns]
    ).cast("array<string>")
    candidates = texts.select(
        "*", F.posexplode(longest_literals).alias("_place", "_piece")
    ).filter(F.contains("_text", "_piece"))
    return candidates.withColumn(
        "pattern", F.get(F.lit(patterns).cast("array<string>"), "_place")
    )


def _extract_ngrams(text: str, length: int, char_class: str) -> Column:
    return F.array_distinct(all_matches(text, f"(?s)(?=({char_class}{{{length}}}))"))


def _find_candidates_by_index(
    texts: DataFrame, row_id: str, patterns: DataFrame
) -> DataFrame:
    """Pair each text with the patterns whose rarest literal n-gram it contains.

    The pattern n-grams are materialized so that Spark knows their size and can avoid shuffling the text n-grams.
    """
    all_ngrams = F.concat(
        *(_extract_ngrams("_text", length, ".") for length in _NGRAM_LENGTHS)
    )
    text_ngrams = texts.select(row_id, F.explode(all_ngrams).alias("_gram"))
    ngrams_by_length = F.array(
        *(_extract_ngrams("pattern", length, "[^%_]") for length in _NGRAM_LENGTHS)
    )
    longest_ngrams = F.filter(ngrams_by_length, lambda ngrams: F.size(ngrams) > 0)[0]
    pattern_ngrams = materialize(
        patterns.withColumn("_gram", F.explode(longest_ngrams)), "pattern-pieces"
    )
    frequencies = (
        lookup_join(text_ngrams, pattern_ngrams, ["_gram"], "left_semi")
        .groupBy("_gram")
        .count()
    )
    rarest_first = [F.asc_nulls_first("count"), "_gram"]
    rarest_ngrams = first_per_group(
        lookup_join(pattern_ngrams, frequencies, ["_gram"]), ["pattern"], rarest_first
    )
    candidates = lookup_join(
        text_ngrams, materialize(rarest_ngrams, "rarest-pieces"), ["_gram"], "inner"
    )
    return texts.join(candidates.select(row_id, "pattern"), row_id)
