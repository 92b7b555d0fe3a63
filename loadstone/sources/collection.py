"""Collections: document tables that are sharded by id and optionally partitioned by time."""

import dataclasses
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.common.rows import collect_bounded
from loadstone.functions.times import DAY, to_naive_utc, bucket_start
from loadstone.schema import DOCUMENT_TIME_FIELD
from loadstone.sources.table import Commit, Table

DEFAULT_SHARDS = 6
MAX_SHARDS = 100_000
SHARD_PREFIX = "shard"

_MINIMAL_SCHEMA = StructType().add("id", "string").add("shard", "string")


@dataclasses.dataclass(frozen=True)
class Periods:
    """Time partitioning settings for a collection. Periods are aligned to the Unix epoch and are start-inclusive."""

    field: str = DOCUMENT_TIME_FIELD
    days: int = 30
    max_active: int = 1000
    delete_expired: bool = False

    def __post_init__(self):
        if self.days < 1 or self.max_active < 1:
            raise ValueError(
                "the period length and the number of active periods must be positive"
            )

    def start(self) -> Column:
        """Return the start of each document's period."""
        return bucket_start(F.col(self.field), self.days * DAY)


def shard_index(shard: Column | str) -> Column:
    """Convert a shard name (``shard1``, ``shard2``, ...) to its zero-based index."""
    return F.substr(shard, F.lit(len(SHARD_PREFIX) + 1)).cast("int") - 1


def _assign_partitions(
    documents: DataFrame, shards: Sequence[str], periods: Periods | None
) -> DataFrame:
    """Fill in missing shards by hashing the id, and add ``period_start`` if ``periods`` is set."""
    by_hash = F.get(
        F.lit(list(shards)), F.pmod(F.xxhash64("id"), F.lit(len(shards))).cast("int")
    )
    sharded = documents.withColumn(
        "shard",
        F.coalesce("shard", by_hash) if "shard" in documents.columns else by_hash,
    )
    if periods is None:
        return sharded
    missing_time_error = F.raise_error(
        F.concat(F.lit(f"no {periods.field} in document "), "id")
    )
    with_period = sharded.withColumn(
        "period_start", F.coalesce(periods.start(), missing_time_error)
    )
    # Rebalancing keeps the file count per period low while still splitting skewed periods across tasks.
    return with_period.hint("rebalance", "period_start")


class Collection(Table):
    """A document table at ``path``, partitioned by shard, or by period if time-partitioned.

    ``ledger`` tracks the lines that resumable loads and streams have ingested.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.ledger = self.side_table("ledger")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        shards: int | Sequence[str] = DEFAULT_SHARDS,
        periods: Periods | None = None,
        documents: DataFrame | None = None,
    ) -> Self:
        """Create a collection from a shard count or a list of shard names, optionally populated with ``documents``.

        An existing collection at ``path`` is replaced in a single commit.
        """
        if isinstance(shards, int):
            shards = [f"{SHARD_PREFIX}{shard_no}" for shard_no in range(1, shards + 1)]
        if not shards:
            raise ValueError("a collection needs at least one shard")
        collection = cls(spark, path)
        partition_by = "period_start" if periods else "shard"
        properties = {
            "shards": list(shards),
            "periods": periods and dataclasses.asdict(periods),
        }
        if documents is None:
            collection._forget_loaded_lines()
            metadata = {
                "schema": _MINIMAL_SCHEMA.jsonValue(),
                "partition_by": partition_by,
                "properties": properties,
            }
            collection._commit(
                collection.head(), folders=[], stream_id=None, batch_id=-1, **metadata
            )
        else:
            collection.replace(
                _assign_partitions(documents, shards, periods), partition_by, properties
            )
        return collection

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, path: str, shards: int = DEFAULT_SHARDS
    ) -> Self:
        """Open the collection at ``path``, or create an empty one if it doesn't exist."""
        collection = cls(spark, path)
        return collection if collection.exists() else cls.create(spark, path, shards)

    @classmethod
    def from_documents(
        cls, documents: DataFrame, path: str, periods: Periods | None = None
    ) -> Self:
        """Create a collection from documents that already have a ``shard`` column."""
        shards = sorted(
            collect_bounded(documents.select("shard").distinct(), MAX_SHARDS, "shards")
        )
        return cls.create(
            documents.sparkSession, path, shards or DEFAULT_SHARDS, periods, documents
        )

    @property
    def shards(self) -> list[str]:
        """The names of all shards, including empty ones."""
        return self._setting("shards")

    @property
    def periods(self) -> Periods | None:
        """The time partitioning settings, or None if the collection isn't time-partitioned."""
        settings = self._setting("periods")
        return settings and Periods(**settings)

    def require_periods(self) -> Periods:
        """Return ``periods``, or raise if the collection isn't time-partitioned."""
        periods = self.periods
        if periods is None:
            raise ValueError(f"the collection at {self.path} isn't split by time")
        return periods

    def side_table(self, name: str) -> Table:
        """Return an auxiliary table under the collection's path, such as the one for rejected lines."""
        return Table(self.spark, f"{self.path}/{name}")

    def clear(self) -> None:
        """Truncate the collection and its ledger so that the same lines can be reloaded."""
        self._forget_loaded_lines()
        super().clear()

    def placed(self, documents: DataFrame) -> DataFrame:
        """Add the partition columns to ``documents``. Missing shards are assigned by hashing the id."""
        return _assign_partitions(documents, self.shards, self.periods)

    def store(self, documents: DataFrame) -> None:
        """Overwrite the collection with ``documents``."""
        self.replace(self.placed(documents))

    def is_active(self) -> Column:
        """Return a predicate on ``period_start`` that matches the latest ``max_active`` non-empty periods."""
        active_periods = self.partitions()[-self.require_periods().max_active :]
        return F.col("period_start") >= F.lit(min(active_periods, default=None)).cast(
            "timestamp_ntz"
        )

    def expire(self) -> list[str]:
        """Drop inactive periods if ``delete_expired`` is set, and return the dropped periods."""
        periods = self.require_periods()
        expired_periods = (
            self.partitions()[: -periods.max_active] if periods.delete_expired else []
        )
        if expired_periods:
            self.rewrite(expired_periods)
        return expired_periods

    def read_periods(self, start: datetime, end: datetime) -> DataFrame:
        """Read only the periods that overlap ``start..end``."""
        lower_bound = str(
            to_naive_utc(start) - timedelta(days=self.require_periods().days)
        )
        return self.read(
            period
            for period in self.partitions()
            if lower_bound < period <= str(to_naive_utc(end))
        )

    def _read(
        self, commit: Commit, folders: list[str], *extra_columns: Column
    ) -> DataFrame:
        # Spark reads an empty-string partition value back as null.
        return super()._read(commit, folders, *extra_columns).fillna({"shard": ""})

    def _setting(self, name: str):
        properties = self.head().properties
        if name not in properties:
            raise FileNotFoundError(f"no collection at {self.path}")
        return properties[name]

    def _forget_loaded_lines(self) -> None:
        if self.ledger.exists():
            self.ledger.clear()
