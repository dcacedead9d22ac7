"""Execute saved detection SQL and generate repairs for failed queries.

Only SQL that Spark parses as a single query is executed, so it cannot create, modify or drop tables. It may not
reference a path or another database, call Java methods or launch programs. Saved queries may read other tables in the
session's database; model-generated proposals are unreviewed and may only read the query history.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywatch.functions.dates import timestamp_ntz_lit
from quaywatch.functions.replies import without_fences
from quaywatch.functions.text import concat_non_null, null_if_empty
from quaywatch.operators.generation import TextGenerator, generated_replies
from quaywatch.operators.joins import lookup_join
from quaywatch.sources.store import Store
from quaywatch.sources.tables import iter_row_batches, create_arrow_df
from quaywatch.sources.workspace import materialize

STATEMENTS_PER_SCAN = 500

_OUTCOME_SCHEMA = "run_sql string, row_count bigint, error string"

_LITERAL_OR_COMMENT = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""

# Syntax to rewrite for Spark SQL: quoted or plural date units, CURRENT_DATE/CURRENT_TIMESTAMP, a trailing semicolon.
_WAREHOUSE_DIALECT_PATTERN = re.compile(
    rf"""{_LITERAL_OR_COMMENT}
    | \bDATEADD\s*\(\s*['"]?(?P<unit>year|quarter|month|week|day|hour|minute|second)s?['"]?\s*,
    | \bCURRENT_(?P<clock>DATE|TIMESTAMP)\b(?:\s*\(\s*\))?
    | (?P<end>;\s*\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)

_SIMPLE_FILTER_PATTERN = re.compile(
    r"""\s*SELECT\s(?P<columns>[\w\s,*]+?)\sFROM\s+query_history\s+WHERE\s(?P<condition>.+?)
    (?:\sORDER\s+BY\s+(?P<order>\w+)(?:\s+(?:ASC|DESC))?\s*?)? (?:\sLIMIT\s+(?P<limit>[0-9]{1,9}))? \s*""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_EXTRA_CLAUSE_PATTERN = re.compile(
    r"\b(?:SELECT|GROUP|HAVING|ORDER|LIMIT)\b", re.IGNORECASE
)

# These match Spark's string representation of parsed plan nodes and of a lower-bound constraint on start_time.
_TABLE_REFERENCE_PATTERN = re.compile(r"'UnresolvedRelation \[(.*?)\], \[")
_CTE_PATTERN = re.compile(r"\ACTE \[(.*?)\]")
_UNSAFE_PLAN_PATTERN = re.compile(
    r"(?i)'(?:\w+\.)*(?:try_reflect|reflect|java_method)\(|'ScriptTransformation |WithUnresolvedIdentifier"
)
_START_BOUND_PATTERN = re.compile(r"\(start_time#\d+ >=? (\d{4}-\d\d-\d\d [\d:.]+)\)")

_FATAL_ERROR_PATTERN = re.compile(r"\[(?:FAILED_READ_FILE|SPARK_JOB_CANCELLED)")


class QueryOutcome(NamedTuple):
    run_sql: str
    row_count: int | None
    error: str | None


class _FilterQuery(NamedTuple):
    run_sql: str
    condition: str
    limit: int


def to_spark_sql(sql: str, now: datetime) -> str:
    """Translate a statement to Spark SQL, pinning the current time to ``now``. Literals and comments are preserved."""

    def translate_match(match: re.Match) -> str:
        if match["unit"]:
            return f"DATEADD({match['unit'].upper()},"
        if match["clock"]:
            return (
                f"DATE '{now.date()}'"
                if match["clock"].upper() == "DATE"
                else f"TIMESTAMP_NTZ '{now}'"
            )
        return "" if match["end"] else match[0]

    return _WAREHOUSE_DIALECT_PATTERN.sub(translate_match, sql)


def _parse_simple_filter(
    sql: str, history: DataFrame, now: datetime
) -> _FilterQuery | None:
    """Parse a query that only projects, filters, sorts and limits the history. Return None for anything else."""

    def mask_match(token: re.Match) -> str:
        return ("'" if token[0][0] in "'\"" else " ") * len(token[0])

    spark_sql = to_spark_sql(sql, now)
    match = _SIMPLE_FILTER_PATTERN.fullmatch(
        re.sub(_LITERAL_OR_COMMENT, mask_match, spark_sql, flags=re.DOTALL)
    )
    if not match or _EXTRA_CLAUSE_PATTERN.search(match["condition"]):
        return None
    referenced_columns = {
        name.strip().lower()
        for name in [*match["columns"].split(","), match["order"] or "*"]
    }
    if not referenced_columns <= {"*", *history.columns}:
        return None
    return _FilterQuery(
        sql,
        spark_sql[slice(*match.span("condition"))],
        int(match["limit"] or sys.maxsize),
    )


def _get_rejection_reason(
    spark: SparkSession, sql: str, history_only: bool
) -> str | None:
    """Return a rejection reason if the SQL is not a single complete query or violates the access rules, else None."""
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
    except (PySparkException, Py4JJavaError) as error:
        return _summarize_error(error)
    plan_text = plan.treeString(False, False, 2**31 - 1, False, False)
    if _UNSAFE_PLAN_PATTERN.search(plan_text):
        return "detection queries may not call Java methods, start programs or compute names"
    allowed_tables = {
        "query_history",
        *", ".join(_CTE_PATTERN.findall(plan_text)).lower().split(", "),
    }
    for table in _TABLE_REFERENCE_PATTERN.findall(plan_text):
        if ", " in table or (history_only and table.lower() not in allowed_tables):
            return f"detection queries may not read {table.replace(', ', '.')}"
    return None


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def _is_fatal_error(error: Exception) -> bool:
    """Return whether the error comes from unreadable data or a cancelled job rather than from the query."""
    return isinstance(error, Py4JJavaError) and bool(
        _FATAL_ERROR_PATTERN.search(_summarize_error(error))
    )


def _run_alone(sql: str, history: DataFrame, now: datetime) -> QueryOutcome:
    spark = history.sparkSession
    view_name = f"history_{uuid4().hex}"
    wrapped_sql = f"WITH query_history AS (TABLE {view_name}) SELECT * FROM (\n{to_spark_sql(sql, now)}\n)"
    history.createTempView(view_name)
    try:
        # Force evaluation of every column: a bare count would let Spark prune the projection and hide errors in it.
        row_size = F.octet_length(F.struct("*").cast("string"))
        return QueryOutcome(
            sql,
            spark.sql(wrapped_sql).select(F.count("*"), F.max(row_size)).first()[0],
            None,
        )
    except (PySparkException, Py4JJavaError) as error:
        if _is_fatal_error(error):
            raise
        return QueryOutcome(sql, None, _summarize_error(error))
    finally:
        spark.catalog.dropTempView(view_name)


def _infer_min_start_time(condition: str, history: DataFrame) -> datetime | None:
    """Return the lower bound on ``start_time`` that Spark's optimizer infers from the condition, if any."""
    constraints = (
        history.filter(condition + "\n")
        ._jdf.queryExecution()
        .optimizedPlan()
        .constraints()
        .toList()
    )
    bounds = (
        _START_BOUND_PATTERN.fullmatch(constraints.apply(i).toString())
        for i in range(constraints.size())
    )
    return max(
        (datetime.fromisoformat(bound[1]) for bound in bounds if bound), default=None
    )


def shared_scan(conditions: Sequence[str], history: DataFrame) -> DataFrame:
    """Return one row with a match count per condition, pruning older history if all have a lower time bound."""
    lower_bounds = [
        _infer_min_start_time(condition, history) for condition in conditions
    ]
    recent = (
        history.filter(F.col("start_time") >= timestamp_ntz_lit(min(lower_bounds)))
        if all(lower_bounds)
        else history
    )
    return recent.select(
        *(F.count_if(F.expr(condition + "\n")) for condition in conditions)
    )


def _run_filter_batch(
    filters: Sequence[_FilterQuery], history: DataFrame, now: datetime
) -> Iterator[QueryOutcome]:
    """Count rows for a batch of simple filter queries in one scan. On error, bisect to isolate the failing queries."""
    if len(filters) <= 1:
        yield from (_run_alone(query.run_sql, history, now) for query in filters)
        return
    try:
        counts = shared_scan([query.condition for query in filters], history).first()
    except (PySparkException, Py4JJavaError) as error:
        if _is_fatal_error(error):
            raise
        midpoint = len(filters) // 2
        yield from _run_filter_batch(filters[:midpoint], history, now)
        yield from _run_filter_batch(filters[midpoint:], history, now)
    else:
        yield from (
            QueryOutcome(query.run_sql, min(count, query.limit), None)
            for query, count in zip(filters, counts)
        )


def _run_statements(
    statements: Sequence[str], history: DataFrame, now: datetime, history_only: bool
) -> Iterator[QueryOutcome]:
    filters = []
    for sql in statements:
        if rejection_reason := _get_rejection_reason(
            history.sparkSession, to_spark_sql(sql, now), history_only
        ):
            yield QueryOutcome(sql, None, rejection_reason)
        elif filter_query := _parse_simple_filter(sql, history, now):
            filters.append(filter_query)
        else:
            yield _run_alone(sql, history, now)
    yield from _run_filter_batch(filters, history, now)


def execute_statements(
    statements: DataFrame,
    history: DataFrame,
    now: datetime,
    batch_size: int = STATEMENTS_PER_SCAN,
    history_only: bool = False,
) -> DataFrame:
    """Execute each row's ``run_sql`` and add its ``row_count`` or ``error``. A failed query does not stop the others.

    Each distinct statement runs once. Spark can only plan SQL on the driver, so statements are fetched ``batch_size``
    at a time. Most detection queries are simple filters, which share one history scan per batch.
    """
    spark = statements.sparkSession
    temp_store = Store(spark)
    schema = StructType.fromDDL(_OUTCOME_SCHEMA)
    temp_store.create("outcomes", schema)
    for batch in iter_row_batches(
        statements.select("run_sql").dropna().distinct(), batch_size
    ):
        outcomes = list(
            _run_statements([row.run_sql for row in batch], history, now, history_only)
        )
        temp_store.append("outcomes", create_arrow_df(spark, outcomes, schema))
    return lookup_join(statements, temp_store.read("outcomes"), ["run_sql"])


def propose_repairs(
    runs: DataFrame,
    history: DataFrame,
    generator: TextGenerator,
    now: datetime,
    calls_per_task: int = 1,
) -> DataFrame:
    """Generate corrected SQL for failed rows from :func:`execute_statements` and return it with its execution result.

    The model is called once per distinct failure. Proposals are not persisted; each must still be saved and approved.
    """
    failed_runs = runs.filter(F.col("error").isNotNull()).select(
        "bcr_id", F.col("run_sql").alias("failed_sql"), "error"
    )
    prompt = concat_non_null(
        f"This query over the table query_history ({', '.join(history.columns)}) does not run.\n\n",
        F.col("failed_sql"),
        "\n\nThe engine answered: ",
        F.col("error"),
        "\n\nReply with a working query that has the same intent, and with nothing else.",
    )
    prompts = failed_runs.select("failed_sql", prompt.alias("prompt")).distinct()
    replies = materialize(
        generated_replies(prompts, generator, calls_per_task), "repair-replies"
    )
    proposals = replies.select(
        "failed_sql", "failure", null_if_empty(without_fences("reply")).alias("run_sql")
    )
    generation_error = F.when(
        F.col("run_sql").isNull(),
        F.coalesce("failure", F.lit("the model proposed nothing")),
    )
    repair_results = execute_statements(
        proposals, history, now, history_only=True
    ).select(
        "failed_sql",
        F.col("run_sql").alias("proposed_sql"),
        F.col("row_count").isNotNull().alias("repaired"),
        "row_count",
        F.coalesce(generation_error, "error").alias("remaining_error"),
    )
    return lookup_join(failed_runs, repair_results, ["failed_sql"])
