"""Batched change data capture (CDC) feeds that tolerate duplicate and out-of-order changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forkcast.operators.changes import (
    apply_changes,
    get_latest_changes,
    filter_newer_changes,
)
from forkcast.operators.materialize import materialize, get_table_size
from forkcast.sources.store import Store, Upsert

CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


class ChangeFeed:
    """A batch of changes, deduplicated against a state table of the latest change per key.

    Deletes are stored as tombstones, so an older change that arrives in a later batch is ignored.

    Attributes:
        pending: The batch's latest change per key, where it is newer than any stored change.
    """

    def __init__(self, store: Store, state_table: str, batch: DataFrame, key: str):
        self._store = store
        self._record = state_table
        self._key = key
        self.pending = materialize(get_latest_changes(batch, key))
        if state_table in store.tables:
            stored_changes = store.read(state_table, only=self.pending.select(key))
            self.pending = materialize(
                filter_newer_changes(self.pending, stored_changes, key)
            )

    @property
    def has_news(self) -> bool:
        """Whether any change is pending."""
        return get_table_size(self.pending).rows > 0

    def recorded(self) -> DataFrame:
        """Return the latest change per key from previous batches."""
        if self._record not in self._store.tables:
            return self.pending.limit(0)
        return self._store.read(self._record)

    def all_changes(self) -> DataFrame:
        """Return the latest change per key across the current and previous batches."""
        if self._record not in self._store.tables:
            return self.pending
        return get_latest_changes(self.recorded().unionByName(self.pending), self._key)

    def applied_to(self, snapshot: DataFrame, unique: bool = False) -> DataFrame:
        """Apply all changes through this batch to a snapshot taken before the first batch."""
        return apply_changes(snapshot, self.all_changes(), self._key, unique)

    def writes(self, columns: Sequence[str] | None = None) -> dict[str, Upsert]:
        """Return the upsert that records the pending changes in the state table.

        If ``columns`` is given, only those columns and the key are stored. Commit the upsert
        together with any writes derived from these changes.
        """
        df = (
            self.pending
            if columns is None
            else self.pending.select(self._key, *columns)
        )
        return {self._record: Upsert(df, [self._key])}
