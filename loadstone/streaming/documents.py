"""Streaming ingestion of document lines (``schema.LINE_SCHEMA`` or ``text_files.stream_lines``) into a collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.operators.batch_tasks import Delivery
from loadstone.operators.documents import extract_line_id
from loadstone.plans import maintenance
from loadstone.plans.incremental import index_lines
from loadstone.plans.indexing import InvertedIndex
from loadstone.sources.collection import Collection
from loadstone.sources.table import MicroBatch
from loadstone.sources.text_files import with_line_numbers
from loadstone.streaming.live_table import StreamJob

DEFAULT_DELIVERY = Delivery(batch_size=100)


class DocumentDelivery(StreamJob):
    """Delivers lines in batches, upserts them into the collection at ``path`` and records them in its ledger.

    For each ID, the last line by file name and line number is the current version, regardless of arrival order.
    """

    def __init__(
        self, spark: SparkSession, path: str, delivery: Delivery = DEFAULT_DELIVERY
    ):
        super().__init__(spark, path)
        self.delivery = delivery
        self.collection = Collection.open_or_create(spark, path)
        self.ledger = self.collection.ledger

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        if not self.ledger.has_batch(batch):
            self.ledger.append(
                index_lines(
                    with_line_numbers(df), self.collection, self.delivery, batch
                ),
                batch,
            )

    def compact(self) -> None:
        maintenance.compact(self.collection)

    def read(self) -> DataFrame:
        """Return the current documents with ``versions``, the number of lines delivered for each."""
        delivered = self.ledger.read().where(F.col("outcome") == "delivered")
        return self.collection.read().join(
            delivered.groupBy("id").agg(F.count("*").alias("versions")), "id"
        )


class SearchableDelivery(DocumentDelivery):
    """Delivers documents and updates ``index``, so that each micro-batch is searchable once it is written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index: InvertedIndex,
        delivery: Delivery = DEFAULT_DELIVERY,
    ):
        super().__init__(spark, path, delivery)
        self.index = index

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        super().add(df, batch)
        if self.index.parts:
            self.index.update(
                self.collection.read(), df.select(extract_line_id().alias("id"))
            )
        else:
            self.index.build(self.collection.read())
