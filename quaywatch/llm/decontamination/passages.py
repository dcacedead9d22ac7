"""Benchmark decontamination: detect and remove documents that contain evaluation items.

A SimHash fingerprint is computed for document windows with the same word count as an item. A multi-index lookup returns
every item of that length within a Hamming radius, and candidates are verified by exact weighted Jaccard similarity of
their shingles. Case, punctuation and whitespace are ignored. Null items and items shorter than a shingle never match.

Items are broadcast, so documents are never shuffled. Each broadcast batch holds at most ``portion_chars`` characters
(a longer item gets its own batch), and each additional batch requires another pass over the corpus.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.arrays import apply_text_udf
from quaywatch.llm.columns import sanitize_text
from quaywatch.llm.decontamination.item_index import ItemIndex, MatchConfig
from quaywatch.operators.joins import lookup_join
from quaywatch.sources.workspace import materialize

# An index uses about six bytes per character of item text.
MAX_BATCH_CHARS = 16 * 1024**2


def _iter_item_batches(
    benchmark: DataFrame, portion_chars: int
) -> Iterator[tuple[list, list[str]]]:
    """Yield the ids and texts of distinct items in batches. Always yields at least one batch."""
    items = (
        benchmark.select("item_id", sanitize_text().alias("text"))
        .filter(F.col("text") != "")
        .distinct()
    )
    item_ids, texts, batch_chars = [], [], 0
    for item_id, text in materialize(items, "benchmark-items").toLocalIterator():
        if texts and batch_chars + len(text) > portion_chars:
            yield item_ids, texts
            item_ids, texts, batch_chars = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        batch_chars += len(text)
    yield item_ids, texts


def _build_search_columns(
    benchmark: DataFrame, config: MatchConfig, portion_chars: int
) -> list[Column]:
    """Build one array column per benchmark batch, holding the matching passages in the ``text`` column."""
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    passages_schema = (
        f"array<struct<item_id: {id_type}, start: long, end: long, similarity: double>>"
    )

    def build_search_column(item_ids: list, item_texts: list[str]) -> Column:
        index = benchmark.sparkSession.sparkContext.broadcast(
            ItemIndex(item_ids, item_texts, config)
        )
        return apply_text_udf(
            lambda texts: index.value.passages(texts), passages_schema
        )

    return [
        build_search_column(*batch)
        for batch in _iter_item_batches(benchmark, portion_chars)
    ]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    portion_chars: int = MAX_BATCH_CHARS,
) -> DataFrame:
    """Return one row per document passage that matches an item in ``benchmark`` (``item_id``, ``text``).

    Output columns are ``doc_id``, ``item_id``, ``start`` and ``end`` (zero-based character offsets, end exclusive) and
    ``similarity``. When overlapping windows match the same item, the most similar is kept; ties go to the earliest.

    Texts are searched in full; null and empty texts have no matches. Duplicate documents are each reported, duplicate
    items are reported once, and null ids are preserved. The result is empty if either input is empty. Other columns
    are ignored.
    """
    search_columns = _build_search_columns(benchmark, config, portion_chars)
    return reduce(
        DataFrame.union,
        (docs.select("doc_id", F.inline(passages)) for passages in search_columns),
    )


def contamination_report(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated``, ``n_passages`` and the most similar passage for its id."""
    best_match = F.min(
        F.struct(
            (-F.col("similarity")).alias("rank"),
            "start",
            "end",
            "item_id",
            "similarity",
        )
    )
    match_summary = passages.groupBy("doc_id").agg(
        F.count("*").alias("n_passages"), best_match.alias("best")
    )
    return lookup_join(docs.select("doc_id"), match_summary, ["doc_id"]).select(
        "doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.zeroifnull("n_passages").alias("n_passages"),
        *(f"best.{name}" for name in ("item_id", "start", "end", "similarity")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    portion_chars: int = MAX_BATCH_CHARS,
) -> DataFrame:
    """Return the rows for which :func:`find_passages` finds no match, with all columns unchanged."""
    *earlier_columns, last_column = _build_search_columns(
        benchmark, config, portion_chars
    )
    for passages in earlier_columns:
        # Materialize between batches so that no task needs two indexes at once.
        docs = materialize(docs.filter(F.size(passages) == 0), "decontaminated")
    return docs.filter(F.size(last_column) == 0)
