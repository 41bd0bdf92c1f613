"""Run streaming queries that write to tables.

None of the jobs sets a watermark, because records may arrive weeks late and must still be counted. Spark's
state store holds only state bounded by the number of contracts or time periods. State that grows with the
log, such as previously seen records, is stored in tables, and each micro-batch reads only the part it needs.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NewType

from pyspark.sql import DataFrame

from viewmart.sources.table import Batch
from viewmart.workspace import short_lived_work

Stream = NewType("Stream", DataFrame)


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval``, the query processes the available input and stops, which suits a scheduler. With one,
    such as ``"5 minutes"``, it runs until stopped. Either way the next run resumes from ``checkpoint``.
    The maintenance callbacks in ``chores`` are called once a minute while the query is active.
    """

    checkpoint: str
    interval: str | None = None
    chores: list[Callable[[], None]] = field(default_factory=list, compare=False)

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, Batch], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch, and wait for the query to terminate.

        A micro-batch is recomputed for every action on it, so ``handler`` should reduce and materialize
        it first. Anything it materializes is deleted when it returns.

        After a failure Spark retries the last micro-batch. ``handler`` must therefore be idempotent,
        or pass the ``Batch`` to its writes so that tables apply them only once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            with short_lived_work(spark):
                handler(
                    batch_df,
                    Batch(
                        spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                        batch_id,
                    ),
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=self.checkpoint)
        while not query.awaitTermination(60):
            for callback in self.chores:
                callback()
