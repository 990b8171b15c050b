"""Writers: typed parquet copies, JSON Lines exports and fresh output folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kassaflow.operators.sequence import checkpoint_folder


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder for job output under the session's shared checkpoint folder.

    Jobs never write where they read, and reruns never overwrite earlier output.
    """
    root = checkpoint_folder(spark)
    return f"{root.rstrip('/')}/outputs/{label}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as parquet to a new folder ``path`` (fails if it already exists)."""
    df.write.mode("errorifexists").parquet(path)


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """The results of independent ``steps``, run at the same time; the first error is raised once all have ended.

    The last tasks of one step leave cores idle, which the other steps then use.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in started]


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row; NULL fields are written as JSON null, not left out.

    Timestamps without zone are written as ISO-8601 text and decimals keep their scale.
    """
    (df.write.mode("errorifexists")
       .option("ignoreNullFields", "false")
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .json(path))


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON Lines written by ``export_json_lines`` back with ``schema``."""
    return (spark.read.schema(schema)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .json(path))
