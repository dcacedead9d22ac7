"""Generate fuzzed copies of the sample tables while preserving their key constraints."""

import random
from pathlib import Path

from tests.support import table_rows, write_tables

# Key columns and non-nullable columns are excluded from fuzzing.
PRESERVED_COLUMNS = {
    "customer": "c_custkey",
    "orders": "o_orderkey",
    "positions": "position_id account_id trade_date",
    "securities": "security_id cusip",
    "lookup_requests": "request_id account_id trade_date mix_draw",
    "benchmark_results": "run_id run_timestamp warehouse_name warehouse_type concurrency_level query_type thread_id"
    " query_start query_end latency_ms",
    "query_history": "query_id start_time visible_at",
    "query_attribution": "query_id start_time",
    "staged_files": "file_path folder size_bytes modified_at listed_at",
    "landed_pages": "fetch_id url fetched_at",
    "notice_registry": "bcr_id bundle_id",
    "assessments": "bcr_id assessment_id",
    "detection_queries": "bcr_id detection_id",
    "notice_events": "event_id event_kind occurred_at",
}
TABLES_ALLOWING_DUPLICATES = (
    "lookup_requests",
    "benchmark_results",
    "query_attribution",
    "staged_files",
    "notice_events",
)

FRAGMENTS = [
    *" \t\n\r\v\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\"',:\\%_$<>{}()*#é\N{WRENCH}",
    *(
        "\r\n",
        "\\N",
        "```",
        "**",
        "<b>",
        "</td>",
        "<main>",
        "</main>",
        "\n# ",
        "\n    SELECT 1 FROM somewhere\n",
    ),
    *(
        "After the change:",
        "What to do",
        "Copy code\n",
        ":::note\nDROP it:::",
        " show ",
        "release notes",
    ),
]


def _fuzz_value(value, rng: random.Random):
    if isinstance(value, dict):
        return (
            None
            if rng.random() < 0.05
            else {name: _fuzz_value(field, rng) for name, field in value.items()}
        )
    if rng.random() < 0.75:
        return value
    if value is None or isinstance(value, bool) or rng.random() < 0.25:
        return None
    if not isinstance(value, str):
        return rng.choice([value * 0, -value]) if hasattr(value, "__neg__") else value
    if rng.random() < 0.25:
        return rng.choice(["", *FRAGMENTS[:8]])
    for _ in range(1 + len(value) // 100):
        position = rng.choice(
            [0, len(value), rng.randint(0, len(value)), rng.randint(0, len(value))]
        )
        value = value[:position] + rng.choice(FRAGMENTS) + value[position:]
    return value


def write_fuzzed_tables(source_dir: str, output_dir: Path, seed: int) -> str:
    """Write each fuzzed table as two files with rows in random order, and return the output directory."""
    rng = random.Random(seed)
    for table_name, preserved_columns in PRESERVED_COLUMNS.items():
        rows = [
            {
                column: (
                    value
                    if column in preserved_columns.split()
                    else _fuzz_value(value, rng)
                )
                for column, value in row.items()
            }
            for row in {
                repr(row): row for row in table_rows(source_dir, table_name)
            }.values()
        ]
        if table_name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        write_tables(output_dir, **{table_name: rows[::2]})
        write_tables(output_dir, **{table_name: rows[1::2]})
    return str(output_dir)
