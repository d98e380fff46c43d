"""Run streaming queries that process each micro-batch with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwire.schemas import INPUT_SCHEMAS
from tickwire.sources.table import ReaderOffset, Table
from tickwire.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamRunner:
    """Run a warehouse's streams, storing their checkpoints and state under ``root/streams/name``.

    every: the trigger interval, such as ``"1 minute"``. If unset, a stream processes all available
        data and stops; the next start resumes from its checkpoint.
    max_files: the maximum number of input files per micro-batch.
    """

    warehouse: Warehouse
    every: str | None = None
    max_files: int | None = None

    def read(self, table_name: str, landing: str) -> DataFrame:
        """Stream Parquet files from a landing directory using the table's declared schema."""
        reader = self.warehouse.spark.readStream.schema(INPUT_SCHEMAS[table_name])
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(landing)

    def state(self, stream: str, name: str, schema: StructType) -> Table:
        """Return a table that persists a stream's state across micro-batches."""
        return Table(self.warehouse.spark, f"{self._folder(stream)}/{name}", schema)

    def start(
        self,
        stream: str,
        rows: DataFrame,
        process_batch: Callable[[DataFrame, ReaderOffset], None],
    ) -> StreamingQuery:
        """Start or resume a stream. A retried batch receives the same offset."""

        def process_with_offset(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(batch, ReaderOffset(f"{stream} {query_id}", batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            rows.writeStream.foreachBatch(process_with_offset)
            .outputMode("update")
            .option("checkpointLocation", f"{self._folder(stream)}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _folder(self, stream: str) -> str:
        return f"{self.warehouse.root}/streams/{stream}"
