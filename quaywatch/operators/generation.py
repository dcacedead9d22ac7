"""Row-wise text generation with a language model."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TextGenerator = Callable[[str], str | None]


def _replace_surrogates(text: str) -> str:
    """Replace surrogate code points, which UTF-8 cannot encode, with question marks."""
    return text.encode(errors="replace").decode()


def generated_replies(
    prompts: DataFrame, generator: TextGenerator, calls_per_task: int = 1
) -> DataFrame:
    """Call ``generator`` on each row's ``prompt`` and add ``reply`` and ``failure`` columns.

    If a call raises or returns anything other than a string or None, only that row fails.
    The generator is serialized to the executors and must be thread-safe if ``calls_per_task`` is above 1. Calls are
    billed and nondeterministic, so materialize the result before reusing it.
    """

    def generate_reply(prompt: str) -> tuple[str | None, str | None]:
        try:
            reply = generator(prompt)
            if not isinstance(reply, str | None):
                raise TypeError(f"the reply is a {type(reply).__name__}, not text")
            return reply and _replace_surrogates(reply), None
        except Exception as error:
            return None, _replace_surrogates(f"{type(error).__name__}: {error}")

    def generate_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                yield pd.DataFrame(
                    list(pool.map(generate_reply, batch)),
                    columns=["reply", "failure"],
                    dtype=object,
                )

    generate_udf = F.pandas_udf(
        generate_batches, "reply string, failure string"
    ).asNondeterministic()
    # Runtime depends on the model calls rather than data size, so repartition across all cores even for small inputs.
    repartitioned_df = prompts.repartition(
        prompts.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.withColumn("_answer", generate_udf("prompt")).select(
        *prompts.columns, "_answer.*"
    )
