"""Model-assisted repair of column-shifted registry rows.

Suspect rows (see ``cleaning.misaligned_predicate``) are sent to a completion
function with their non-NULL correctable fields; replies are stored once,
parsed with Spark's JSON reader, and only non-NULL corrections overwrite
cells.  The completion function is injected, so any model client (or a
deterministic stand-in) can be used; calls run on executors in Arrow
batches, and concurrency is bounded by the number of partitions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremap.functions.patterns import CORRECTABLE_COLUMNS
from caremap.operators.cleaning import misaligned_predicate, with_row_key

INSTRUCTION = ("Some values of this facility record may sit in the wrong column. Reply with a JSON object "
               '{"column_corrections": {column: corrected value}} naming only the columns to change.')


def correction_prompts(suspects: DataFrame, columns: list[str] = CORRECTABLE_COLUMNS) -> DataFrame:
    """One prompt per distinct suspect row: the instruction and the row's non-NULL fields as JSON."""
    fields = F.to_json(F.struct(*[F.col(c) for c in columns]))
    return suspects.select("row_key", F.concat(F.lit(INSTRUCTION + "\nRecord: "), fields).alias("prompt")).distinct()


def propose_corrections(prompts: DataFrame, complete: Callable[[str], str], retries: int = 2,
                        backoff_seconds: tuple[float, ...] = (1.0, 2.0), partitions: int | None = None) -> DataFrame:
    """Ask ``complete`` for each prompt; a final failure gives no reply.

    Failed prompts of a batch are asked again together after each pause, so that
    the time spent waiting doesn't grow with the number of failures.
    """
    if partitions:
        prompts = prompts.repartition(partitions, "row_key")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = [None] * len(batch)
            waiting = list(enumerate(batch["prompt"]))
            for attempt in range(retries + 1):
                if attempt and waiting:
                    time.sleep(backoff_seconds[min(attempt, len(backoff_seconds)) - 1])
                failed = []
                for i, prompt in waiting:
                    try:
                        replies[i] = complete(prompt)
                    except Exception:  # a failed call is retried, then recorded as no reply
                        failed.append((i, prompt))
                waiting = failed
            yield pd.DataFrame({"row_key": batch["row_key"], "reply": replies})

    return prompts.mapInPandas(call, "row_key string, reply string")


def parse_corrections(replies: DataFrame, columns: list[str] = CORRECTABLE_COLUMNS) -> DataFrame:
    """Corrections from the first JSON object of each reply; invalid JSON gives none.

    The text from the first ``{`` is read as an object with a
    ``column_corrections`` member; trailing prose is ignored, a repeated key
    keeps its last value, and ``null``, ``"null"``, ``"NULL"`` and ``""``
    become NULL.
    """
    schema = "struct<column_corrections:struct<" + ",".join(f"`{c}`:string" for c in columns) + ">>"
    start = F.instr(F.col("reply"), "{")
    body = F.when(start > 0, F.expr("substr(reply, instr(reply, '{'))"))
    parsed = replies.select("row_key", F.from_json(body, schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}).alias("j"))

    def value(c: str):
        v = F.col(f"j.column_corrections.`{c}`")
        return F.when(~v.isin("null", "NULL", ""), v)

    return parsed.select("row_key", *[value(c).alias(c) for c in columns])


def apply_corrections(df: DataFrame, fixes: DataFrame, columns: list[str] = CORRECTABLE_COLUMNS) -> DataFrame:
    """Overwrite a cell only where its correction is non-NULL; rows join on their row key."""
    per_key = fixes.groupBy("row_key").agg(*[F.max(c).alias(f"_fix_{c}") for c in columns])
    joined = df.join(per_key, "row_key", "left")
    return joined.select(*[F.coalesce(F.col(f"_fix_{c}"), F.col(c)).alias(c) if c in columns else F.col(c)
                           for c in df.columns])


def repair_rows(cleaned: DataFrame, complete: Callable[[str], str] | None, reply_path: str | None = None,
                columns: list[str] = CORRECTABLE_COLUMNS) -> DataFrame:
    """Cleaned rows with model corrections applied; with no model the rows pass through.

    Replies are written to ``reply_path`` before they are parsed, so each
    suspect is asked once even if Spark re-runs a task downstream.
    """
    if complete is None:
        return cleaned
    keyed = with_row_key(cleaned)
    prompts = correction_prompts(keyed.filter(misaligned_predicate()), columns)
    replies = propose_corrections(prompts, complete)
    if reply_path:
        replies.write.mode("overwrite").parquet(reply_path)
        replies = cleaned.sparkSession.read.parquet(reply_path)
    fixed = apply_corrections(keyed, parse_corrections(replies, columns), columns)
    return fixed.drop("row_key")
