"""Tables of micro-batches, each in a folder of its own.

Structured Streaming replays a micro-batch after a failure under the number it
had. It then replaces its own folder, so no row is there twice. Batches are
numbered by each stream, which is named by its checkpoint, so several streams may
write to one table::

    table/<part>/stream=<stream>/batch=<number>/...
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

Fold = Callable[[DataFrame], DataFrame]


def write_batch(rows: DataFrame, table: str, part: str, stream: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows in place of what an earlier attempt at it left."""
    name = hashlib.md5(stream.encode()).hexdigest()[:12]
    folder = f"{table.rstrip('/')}/{part}/stream={name}/batch={batch_id}"
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)


def read_batches(spark: SparkSession, table: str, part: str, schema: T.StructType | str) -> DataFrame:
    """The rows of all batches; none if nothing has been written yet."""
    none = spark.createDataFrame([], schema)
    try:
        rows = spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{part}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return none
    return rows.select(*none.columns)


def start_batches(
    stream: DataFrame, run: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Run a function per micro-batch; with ``available_now`` only for what has arrived."""
    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def start_summaries(
    stream: DataFrame, folds: Mapping[str, Fold], table: str, checkpoint: str | None = None, available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Write summaries of every micro-batch, one table part per entry of ``folds``.

    A summary is made of counts or latest rows, which readers put together. No
    state is kept between batches, and how rows are grouped on arrival changes nothing.
    """
    checkpoint = checkpoint or f"{table.rstrip('/')}/_checkpoint"

    def run(batch: DataFrame, batch_id: int) -> None:
        for part, fold in folds.items():
            write_batch(fold(batch), table, part, checkpoint, batch_id)

    return start_batches(stream, run, checkpoint, available_now, processing_time)
