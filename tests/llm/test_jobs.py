"""Tests for every job and pipeline stage on sample tables, edge-case rows and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quaywatch.catalog import all_jobs
from quaywatch.cli import main
from quaywatch.llm import jobs
from quaywatch.llm.dedup.near_duplicates import drop_near_duplicates
from quaywatch.llm.quality.rules import drop_rejected
from quaywatch.llm.sharding import assign_shards
from quaywatch.llm.tables import read_corpus_table
from quaywatch.plans.portable_sql import load_portable_sql
from quaywatch.sources.workspace import materialize
from tests.llm.corpus import (
    BYTE_LEVEL,
    EDGE_CASE_TEXTS,
    WORD_LEVEL,
    assert_contiguous_packing,
    create_documents_df,
    load_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    collect_rows,
    query_duckdb,
    table_rows,
)

PER_DOCUMENT_JOBS = [
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.benchmark_contamination,
    jobs.token_counts,
    jobs.license_scan,
    jobs.shard_manifest,
    jobs.quality_rule_verdicts,
    jobs.quality_scores,
]
CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_text(1, 50_000)),
    (21, generate_text(3, 60)),
]
EDGE_CASE_ROWS += [
    (21, generate_text(2, 60)),
    (None, generate_text(4, 60)),
    (None, None),
] * 2


def write_corpus(spark, folder: Path, **tables) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        df = with_conflicting_columns(create_df(spark, schema, tables.get(name, [])))
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def to_document_rows(rows) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in rows]


@pytest.fixture(scope="module", params=["odd", "empty"])
def awkward_dir(request, spark, tmp_path_factory):
    tables = {
        "documents": to_document_rows(EDGE_CASE_ROWS),
        "labels": [
            (0, 0, 1),
            (1, None, None),
            (None, 1, 0),
            (3, 0, 1),
            (20, 1, 0),
            (21, 1, 0),
            (21, 1, 0),
        ],
        "benchmark": [(None, generate_text(4, 60)), (1, None), (1, "")],
    }
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        **(tables if request.param == "odd" else {}),
    )


def test_jobs_return_one_result_per_input_row(spark, awkward_dir):
    def get_first_pieces(spark, data_dir):
        return jobs.packed_sequences(spark, data_dir).filter("piece = 0")

    expected_ids = Counter(
        row["doc_id"] for row in table_rows(awkward_dir, "documents")
    )
    with ThreadPoolExecutor(4) as pool:
        for rows in pool.map(
            lambda job: collect_rows(job(spark, awkward_dir)),
            [*PER_DOCUMENT_JOBS, get_first_pieces],
        ):
            assert Counter(row["doc_id"] for row in rows) == expected_ids
            assert all(
                0 <= row.get("score", 0) <= 1 and row.get("held_out", False) is not None
                for row in rows
            )


def test_stages_handle_edge_cases_and_filters_do_not_modify_rows(spark, awkward_dir):
    docs = read_corpus_table(spark, awkward_dir, "documents")
    with ThreadPoolExecutor(4) as pool:
        *filter_outputs, pieces = pool.map(
            lambda stage: collect_rows(stage[1](spark, docs, awkward_dir)),
            corpus_pipeline.STAGES,
        )
    input_rows = collect_rows(docs)
    assert all(
        bool(rows) == bool(input_rows) and all(row in input_rows for row in rows)
        for rows in filter_outputs
    )
    assert sum(piece["piece"] == 0 for piece in pieces) == len(input_rows)


def test_handles_duplicate_column_names(spark):
    docs = create_documents_df(
        spark, [generate_text(1, 40), generate_text(1, 40), generate_text(2, 40)]
    )
    docs = docs.select(
        "*",
        F.lit(1).alias("row"),
        F.lit(2).alias("row"),
        F.lit(3).alias("a.b"),
        F.lit(4).alias("SLOT"),
    )
    assert (
        sorted(drop_near_duplicates(drop_rejected(docs)).collect())
        == docs.filter("doc_id != 1").collect()
    )
    assert assign_shards(docs, [1]).columns == [*docs.columns[:-1], "shard", "slot"]


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    main(
        [
            "shard_manifest",
            "--data-dir",
            sample_dir,
            "--shards",
            "3",
            "--output",
            f"{tmp_path}/out",
        ],
        all_jobs([jobs]),
    )
    shard_moves = {
        (row["shard"], row["grown_shard"])
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/out"))
    }
    assert shard_moves == {
        (shard, new_shard) for shard in range(3) for new_shard in (shard, 3)
    }


@pytest.mark.parametrize("job", [jobs.quality_rule_verdicts, jobs.archive_pages])
def test_sample_results_match_reference_sql(spark, sample_dir, job):
    assert_same_rows(
        job(spark, sample_dir),
        query_duckdb(sample_dir, load_portable_sql(job.__name__)),
    )


def test_sample_token_counts_and_checksums_match_reference_tokenizer(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in table_rows(sample_dir, "documents")
    }

    def tokenize_documents(tokenizer_name: str) -> dict[int, list[int]]:
        encodings = load_reference_tokenizer(tokenizer_name).encode_batch(
            list(texts.values()), add_special_tokens=False
        )
        return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}

    counts = collect_by_key(
        jobs.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == {
        doc_id: (len(token_ids), len(token_ids) > 1024)
        for doc_id, token_ids in tokenize_documents(BYTE_LEVEL).items()
    }
    pieces = collect_rows(jobs.packed_sequences(spark, sample_dir))
    assert {
        (piece["doc_id"], piece["start"]): piece["ids_crc32"] for piece in pieces
    } == {
        (doc_id, start): zlib.crc32(
            np.array([*token_ids, 1][start : start + 4096], "<u4")
        )
        for doc_id, token_ids in tokenize_documents(WORD_LEVEL).items()
        for start in range(0, len(token_ids) + 1, 4096)
    }


def test_null_text_is_hashed_as_empty_string(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, documents=to_document_rows([(1, None), (2, ""), (3, "é")])
    )
    manifest = collect_by_key(
        jobs.shard_manifest(spark, data_dir), "doc_id", "size", "text_crc32"
    )
    assert manifest == {1: (8, 0), 2: (8, 0), 3: (10, zlib.crc32("é".encode()))}
    groups = collect_by_key(
        jobs.near_duplicates(spark, data_dir), "doc_id", "fingerprint", "component_id"
    )
    assert groups[1] == groups[2] == ("0" * 16, 1) and groups[3][1] == 3


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(jobs.toxicity_scores, "toxic", 4, 2), (jobs.quality_scores, "quality", 5, 0)],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, data_root, tmp_path, job, label, folds, fold
):
    labels = table_rows(str(data_root / "sf0.1"), "labels")
    ground_truth = {
        row["doc_id"]: row[label]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    }
    # Flip the held-out labels to detect leakage: a model trained on them would predict the wrong class.
    flipped_labels = [
        row | {label: 1 - row[label]} if row["doc_id"] in ground_truth else row
        for row in labels
    ]
    create_df(spark, CORPUS_SCHEMAS["labels"], flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    predictions = collect_by_key(
        job(spark, str(tmp_path)).filter("held_out"), "doc_id", "predicted"
    )
    confusion = Counter(
        (ground_truth[doc_id], predictions[doc_id]) for doc_id in ground_truth
    )
    for value in (0, 1):
        assert (
            confusion[value, value]
            / (confusion[value, value] + (confusion[0, 1] + confusion[1, 0]) / 2)
            > 0.92
        )


def test_each_filter_stage_drops_only_its_target_documents(spark, tmp_path):
    # The toxic examples are synthetic test data.
    item = generate_text(999, 30)
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(120)}
    drops_by_stage = [
        {200: "too short", 201: generate_text(1, 10) * 9},
        {300 + i: f"{generate_text(300 + i, 60)} you stupid idiot" for i in range(20)},
        {
            400: clean_texts[7],
            401: clean_texts[8].replace(" ", "  ").replace("ka", "Ka"),
        },
        {500: f"{generate_text(500, 70)} {item} {generate_text(501, 70)}"},
    ]
    texts = clean_texts | {
        doc_id: text
        for expected_drops in drops_by_stage
        for doc_id, text in expected_drops.items()
    }
    labels = [
        (doc_id, 1, int(doc_id in drops_by_stage[1])) for doc_id in texts if doc_id % 2
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=to_document_rows(texts.items()),
        labels=labels,
        benchmark=[(1, item)],
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    remaining_ids = set(texts)
    for (name, stage), expected_drops in zip(corpus_pipeline.STAGES, drops_by_stage):
        docs = materialize(stage(spark, docs, data_dir), name)
        remaining_ids = remaining_ids - set(expected_drops)
        assert set(collect_by_key(docs, "doc_id")) == remaining_ids, name


def test_pipeline_packs_filtered_sample_into_fewest_sequences(spark, sample_dir):
    pieces = collect_rows(corpus_pipeline.run(spark, sample_dir))
    assert assert_contiguous_packing(pieces, 4096) == -(
        -sum(piece["length"] for piece in pieces) // 4096
    )
    texts = {row["doc_id"]: row["text"] for row in table_rows(sample_dir, "documents")}
    retained_texts = [texts[piece["doc_id"]] for piece in pieces if piece["piece"] == 0]
    assert len(set(retained_texts)) == len(retained_texts) > len(texts) / 2
    assert not any(
        item["text"] in text
        for item in table_rows(sample_dir, "benchmark")
        for text in retained_texts
    )
