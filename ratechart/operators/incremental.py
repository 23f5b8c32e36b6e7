"""A materialized view of a ledger that recomputes only the keys changed by each batch."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratechart.functions import ColumnOrName
from ratechart.sources.ledger import Ledger
from ratechart.sources.partitioned import PartitionedTable
from ratechart.sources.tables import materialize_if_strict
from ratechart.spec import OnInvalid


class IncrementalTable:
    """A table storing `transform` of a ledger's combined entries, partitioned like the ledger.

    If the ledger repartitions its entries (`is_dealt`), each changed partition is recomputed in
    full and written by the tasks that compute it. This shuffles its entries once and never
    shuffles its stored rows.

    Args:
        key: Key expressions valid for both ledger entries and output rows. Each row must depend
            only on entries with the same key, all of which must be in that row's partition.
    """

    def __init__(
        self,
        path: str,
        ledger: Ledger,
        key: Sequence[ColumnOrName],
        transform: Callable[[DataFrame], DataFrame],
        on_invalid: OnInvalid = "null",
    ) -> None:
        self.ledger = ledger
        self._derive = transform
        self._on_invalid = on_invalid
        # Struct fields are compared with null-safe equality.
        self._key = F.struct(*key)
        empty_df = ledger.entries(until=-1)
        schema = transform(
            ledger.combine(empty_df) if ledger.is_dealt else empty_df
        ).schema
        self._table = PartitionedTable(
            ledger.spark, path, schema, ledger.part, ledger.is_dealt
        )

    def apply(self, entries: DataFrame, name: int | None = None) -> None:
        """Apply a batch. Retries with the same `name` are idempotent, even after a partial run."""
        previous_batch = self.ledger.last_batch()
        is_up_to_date = previous_batch >= 0 and self.ledger.is_settled()
        self.ledger.post(entries, name)
        if (
            is_up_to_date
            and self.ledger.last_batch() > previous_batch
            and not self.ledger.is_dealt
        ):
            self._derive_changed_keys()
            self.ledger.settle()
        self.catch_up()

    def catch_up(self) -> None:
        """Recompute whole partitions: all on the first run, then any that may be out of date."""
        if not self.ledger.is_settled():
            partitions = self.ledger.unsettled_parts()
            self._store(
                materialize_if_strict(
                    self._derive(self.ledger.read(partitions)), self._on_invalid
                ),
                partitions,
            )
            self.ledger.settle()

    def read(self) -> DataFrame:
        """Read the stored table."""
        return self._table.read()

    def _derive_changed_keys(self) -> None:
        latest_entries, partitions = self.ledger.latest()
        if not partitions:
            return
        changed_keys = latest_entries.select(self._key.alias("changed_key")).distinct()

        def join_changed_keys(df: DataFrame, how: str) -> DataFrame:
            keyed = df.withColumn("changed_key", self._key)
            return keyed.join(changed_keys, "changed_key", how).drop("changed_key")

        entries = self.ledger.combine(
            join_changed_keys(self.ledger.entries(partitions), "left_semi")
        )
        unchanged = join_changed_keys(self._stored(partitions), "left_anti")
        self._store(self._derive(entries).unionByName(unchanged), partitions)

    def _stored(self, partitions: Collection[str]) -> DataFrame:
        return self._table.read(partitions)

    def _store(self, df: DataFrame, partitions: Collection[str] | None) -> None:
        self._table.replace(df, partitions)
