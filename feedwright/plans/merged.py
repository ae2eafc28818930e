"""Keyed tables that grow by small batches.

A merge that rewrites its table costs as much as the table, however small the batch. A MergedTable
keeps every batch of row versions as it came; reading picks the version of each key that counts.
Now and then the merged rows are written as a new base, so reading stays cheap too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from feedwright.operators.latest import latest_per_key, latest_versions
from feedwright.operators.merge import conform
from feedwright.plans import members, redemptions
from feedwright.plans.warehouse import Warehouse

#: The number of the batch that a row version came with, 0 for the first rows of a table.
BATCH = "_batch"
COMPACT_AFTER = 16


class MergedTable:
    """A base, `version=n`, that holds all batches up to n merged, and the batches after it.

    Batches are numbered by the caller. A batch written again replaces itself, so a retried load
    changes nothing. `latest` picks the rows that count from all versions, which carry BATCH.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType, latest: Callable[[DataFrame], DataFrame]):
        self.warehouse = warehouse
        self.name = name
        self.schema = schema
        self.latest = latest

    def _later(self, until: int | None) -> tuple[int | None, list[str]]:
        """The newest base and the batches after it, both up to `until`."""
        within = lambda n: until is None or n <= until
        bases = [v for v in self.warehouse.versions(self.name) if within(v)]
        base = bases[-1] if bases else None
        batches = [b for b in self.warehouse.batches(self.name) if within(int(b)) and (base is None or int(b) > base)]
        return base, batches

    def start(self, rows: DataFrame) -> None:
        """Give a table that holds nothing yet its first rows."""
        if self._later(None) == (None, []):
            self.warehouse.write(self.name, rows.select(*self.schema.names), version=0)

    def next_batch(self) -> int:
        base, batches = self._later(None)
        return max([base or 0, *map(int, batches)]) + 1

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write one batch of row versions, and nothing else; columns that they lack are NULL."""
        columns = [(f.name, f.dataType.simpleString()) for f in self.schema]
        self.warehouse.append(self.name, conform(rows, columns), f"{batch:09d}")

    def append_batches(self, rows: DataFrame, batches: list[int]) -> None:
        """Write several batches of row versions at once; BATCH tells each row's own."""
        columns = [(f.name, f.dataType.simpleString()) for f in self.schema]
        named = conform(rows, [*columns, (BATCH, "string")]).withColumn("load_batch", F.lpad(BATCH, 9, "0")).drop(BATCH)
        self.warehouse.append_batches(self.name, named, [f"{batch:09d}" for batch in batches])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make `rows` the whole table, for the repairs that take rows out, and return what is stored."""
        return self.warehouse.write(self.name, rows.select(*self.schema.names), version=self.next_batch())

    def read(self, until: int | None = None) -> DataFrame | None:
        """The merged rows, as of batch `until` if given; None if there is nothing."""
        base, batches = self._later(until)
        stored = None if base is None else self.warehouse.read(self.name, self.schema, base)
        if not batches:
            return stored
        later = self.warehouse.read_appended(self.name, self.schema, batches)
        versions = later.withColumn(BATCH, self.warehouse.batch_of_row().cast("int"))
        if stored is not None:
            versions = versions.unionByName(stored.withColumn(BATCH, F.lit(base)))
        return self.latest(versions).select(*self.schema.names)

    def compact(self, until: int, after: int = COMPACT_AFTER) -> None:
        """Write a new base once `after` batches follow the last one; earlier files stay."""
        if len(self._later(until)[1]) >= after:
            self.warehouse.write(self.name, self.read(until), version=until)


def newest_batch_wins(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """MERGE semantics: a batch's rows replace those of the same key from earlier batches."""
    order = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return lambda versions: versions.withColumn("_rank", F.rank().over(order)).where("_rank = 1")


DEAD_LETTER_KEYS = {
    "quarantine_members": ("source_file_name", "source_file_row_number"),
    "quarantine_redemptions": ("quarantine_record_id",),
    "orphan_redemptions": ("source_file_name", "txn_id"),
}


#: What replaying adds to an orphan's row; both are NULL until its first replay.
REPLAY_COLUMNS = [StructField("replay_status", StringType()), StructField("replayed_at", TimestampNTZType())]


def dead_letter_table(warehouse: Warehouse, name: str, schema: StructType) -> MergedTable:
    """A dead-letter table: later rows of a key replace earlier ones, and runs never delete any."""
    if name == "orphan_redemptions":
        schema = StructType([*schema, *REPLAY_COLUMNS])
    return MergedTable(warehouse, name, schema, newest_batch_wins(*DEAD_LETTER_KEYS[name]))


def feed_table(warehouse: Warehouse, name: str = "raw_redemption_feed") -> MergedTable:
    """The merged redemption feed: the latest version of a transaction in lineage order."""
    order = redemptions.lineage_latest_first()
    schema = StructType.fromDDL(", ".join(" ".join(column) for column in redemptions.FEED_SCHEMA))
    return MergedTable(warehouse, name, schema, lambda versions: latest_versions(versions.drop(BATCH), "txn_id", order))


def member_table(warehouse: Warehouse, name: str, schema: StructType) -> MergedTable:
    """Current clean members: each member's best row of all batches."""
    return MergedTable(warehouse, name, schema, lambda versions: latest_per_key(versions, ["member_id"], members.member_recency()))
