"""Exactly-once output of ``foreachBatch`` micro-batches, without deleting anything.

``foreachBatch`` may run a micro-batch again after a failure. Each run of batch N
writes its tables to a new attempt folder ``<root>/<table>/batch_id=N/attempt=<id>``
and then writes a commit marker ``<root>/_commits/batch_id=N/attempt=<id>``. Readers
only read committed attempts, and a batch that already has a marker is skipped,
so a replay neither duplicates nor changes output. Leftovers of an attempt that
crashed before its marker are never read.

A stream may run for months, so no micro-batch reads the markers or tables of all
earlier ones. It looks at its own marker, at the table of the batch before it, and at
the request ids handled earlier, which are stored by blocks of ``ID_BLOCK`` ids.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ID_BLOCK = 100_000


def _block() -> Column:
    return F.floor(F.col("request_id") / ID_BLOCK)


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read_if_there(self, path: str, schema: str | None = None) -> DataFrame | None:
        try:
            return (self.spark.read if schema is None else self.spark.read.schema(schema)).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def committed(self) -> dict[int, str]:
        """Committed attempt per batch id (one small row per micro-batch), for readers of the whole output."""
        marks = self._read_if_there(f"{self.root}/_commits")
        if marks is None:
            return {}
        return {int(r.batch_id): str(r.attempt) for r in marks.select("batch_id", "attempt").collect()}

    def attempt_of(self, batch_id: int) -> str | None:
        """The committed attempt of one batch, or None."""
        mark = self._read_if_there(f"{self.root}/_commits/batch_id={batch_id}")
        return None if mark is None else str(mark.select("attempt").first().attempt)

    def is_committed(self, batch_id: int) -> bool:
        return self.attempt_of(batch_id) is not None

    def read(self, table: str) -> DataFrame | None:
        """Union of the committed outputs of ``table``."""
        paths = [f"{self.root}/{table}/batch_id={b}/attempt={a}" for b, a in sorted(self.committed().items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read_batch(self, table: str, batch_id: int) -> DataFrame:
        """The committed output of one batch."""
        attempt = self.attempt_of(batch_id)
        if attempt is None:
            raise RuntimeError(f"{self.root} has no committed batch {batch_id}; was the output folder changed?")
        return self.spark.read.parquet(f"{self.root}/{table}/batch_id={batch_id}/attempt={attempt}")

    def not_handled(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """``requests`` whose ids no batch before ``batch_id`` has recorded.

        Only the blocks of ids that occur in ``requests`` are read. A crashed attempt may have recorded ids too;
        its batch ran again over the same requests, so they are handled all the same.
        """
        blocks = requests.where("request_id is not null").select(_block().alias("block")).distinct().collect()
        known = [self._read_if_there(f"{self.root}/handled/id_block={r.block}", "request_id long, batch_id long")
                 for r in blocks]
        known = [ids for ids in known if ids is not None]
        if not known:
            return requests
        earlier = reduce(DataFrame.unionByName, known).where(F.col("batch_id") < batch_id)
        return requests.join(earlier, "request_id", "left_anti")

    def commit(self, batch_id: int, frames: dict[str, DataFrame], handled: str | None = None) -> None:
        """Write every frame of batch ``batch_id`` to a fresh attempt, then mark it committed.

        ``handled`` names the frame whose request ids later batches must not take again.
        """
        attempt = "a" + uuid.uuid4().hex
        for table, df in frames.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{table}/batch_id={batch_id}/attempt={attempt}")
        if handled is not None:
            ids = self.spark.read.parquet(f"{self.root}/{handled}/batch_id={batch_id}/attempt={attempt}")
            (ids.select("request_id", F.lit(batch_id).cast("long").alias("batch_id"), _block().alias("id_block"))
             .repartition("id_block").write.partitionBy("id_block").mode("append").parquet(f"{self.root}/handled"))
        marker = self.spark.range(1).select(F.lit(True).alias("committed"))
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/_commits/batch_id={batch_id}/attempt={attempt}")
