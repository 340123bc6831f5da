"""Incremental tables that append one part per batch, with exactly-once semantics.

Each batch writes only its changes, and parts are merged on read into one row per key. Parts are tagged with their
batch number and a batch reads only earlier parts, so retries are idempotent: a rerun replaces its own output.

A table keyed by a single id is range-partitioned on that id. A batch reads only the ranges that contain its ids.
A range is compacted once it accumulates too many parts, and is split during compaction if it has grown too large.
"""

import math
from bisect import bisect_right
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from wardcast.functions.literals import create_empty_df
from wardcast.operators.joins import lookup_join
from wardcast.runtime import materialize
from wardcast.sources import files
from wardcast.sources.id_ranges import (
    FIRST_RANGE,
    compute_range_boundaries,
    assign_range,
)
from wardcast.sources.warehouse import Warehouse

PARTS_PER_SNAPSHOT = 32
BYTES_PER_RANGE = 256 << 20
SLICES_PER_RANGE = 16

_FOLDER = "_ledgers"
_RANGE = "ids_from"
_SLICE = "_slice"

# Maps each range's lower bound to its data directories and their sizes in bytes.
Layout = dict[int, dict[str, int]]


class Ledger:
    """A merge-on-read table with the given ``schema`` and one row per distinct value of ``keys``.

    ``fold`` lists the SQL aggregate expressions that merge rows with the same key. They must be idempotent:
    re-aggregating merged rows must not change them. Without ``fold``, the table is append-only.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        fold: Sequence[str] = (),
    ):
        self.warehouse = warehouse
        self.name = name
        self.schema = schema
        self.keys = keys
        self.fold = fold
        self._store = Warehouse(warehouse.spark, warehouse.path(_FOLDER))
        self._id = (
            keys[0]
            if len(keys) == 1
            and StructType.fromDDL(schema)[keys[0]].dataType == LongType()
            else None
        )

    @classmethod
    def all_in(cls, warehouse: Warehouse) -> dict[str, "Ledger"]:
        """Return all ledgers stored in a warehouse, keyed by name."""
        store = Warehouse(warehouse.spark, warehouse.path(_FOLDER))
        return {
            name: cls(warehouse, name, **store.note(store.current(name))["table"])
            for name in store.tables()
        }

    def _state(self, before: int | None = None) -> dict:
        """Return the table state from the latest part, or from the latest part preceding batch ``before``."""
        states = map(self._store.note, self._store.versions(self.name))
        initial_state = {"batch_no": -1, "layout": {FIRST_RANGE: {}}, "remarks": {}}
        state = next(
            (state for state in states if before is None or state["batch_no"] < before),
            initial_state,
        )
        return state | {
            "layout": {
                int(start): folders for start, folders in state["layout"].items()
            }
        }

    def progress(self) -> tuple[int, dict]:
        """Return the next batch number and the ``remarks`` metadata saved by the last batch."""
        state = self._state()
        return state["batch_no"] + 1, state["remarks"]

    def _paths(
        self, layout: Layout, ranges: Collection[int] | None = None
    ) -> list[str]:
        return [
            self._store.path(self.name, folder, f"{_RANGE}={start}")
            for start in (layout if ranges is None else ranges)
            for folder in layout[start]
        ]

    def paths(self) -> list[str]:
        """Return the directories containing the table's unmerged rows."""
        return self._paths(self._state()["layout"])

    def _rows(self, layout: Layout, ranges: Collection[int] | None = None) -> DataFrame:
        spark = self.warehouse.spark
        paths = self._paths(layout, ranges)
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self.schema)
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*map(F.expr, self.fold)) if self.fold else df

    def read(
        self, before: int | None = None, ranges: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot preceding batch ``before``, optionally limited to ``ranges``."""
        layout = self._state(before)["layout"]
        df = self._rows(layout, ranges)
        return (
            self._folded(df)
            if any(len(folders) > 1 for folders in layout.values())
            else df
        )

    def touched_ranges(self, batch_no: int, batch_df: DataFrame) -> list[int]:
        """Return the range partitions that contain the batch's ids."""
        ranges = list(self._state(batch_no)["layout"])
        if len(ranges) == 1:
            return ranges
        return [
            row[0]
            for row in batch_df.select(assign_range(self._id, ranges))
            .distinct()
            .collect()
        ]

    def earlier_rows(self, batch_no: int, batch_df: DataFrame) -> DataFrame:
        """Return the merged rows from earlier batches that match this batch's keys."""
        layout = self._state(batch_no)["layout"]
        ranges = self.touched_ranges(batch_no, batch_df)
        existing_df = self._rows(layout, ranges)
        if self._paths(layout, ranges):
            keys_df = batch_df.select(*self.keys).distinct()
            existing_df = materialize(
                lookup_join(
                    existing_df, keys_df, list(self.keys), "left_semi", batch_df.count()
                )
            )
        return self._folded(existing_df)

    def unseen(self, batch_no: int, batch_df: DataFrame) -> DataFrame:
        """Deduplicate a batch by key and drop rows whose key was written by an earlier batch."""
        keys = list(self.keys)
        return batch_df.dropDuplicates(keys).join(
            self.earlier_rows(batch_no, batch_df), keys, "left_anti"
        )

    def add(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Append a batch's changes, compact ranges as needed, and return the changes as written."""
        if batch_no < self._state()["batch_no"]:
            raise RuntimeError(
                f"{self.name} is ahead of its stream, whose checkpoint must have been lost"
            )
        layout, added = self._add_part(
            batch_no, self._state(batch_no)["layout"], self._folded(df), {}
        )
        to_compact = [
            start
            for start in added
            if len(layout[start]) > PARTS_PER_SNAPSHOT or self._is_large(layout[start])
        ]
        if self.keys and to_compact:
            stored_df = self._rows(layout, to_compact)
            self._add_part(
                batch_no, self._cleared(layout, to_compact), self._folded(stored_df), {}
            )
        return self._rows(added)

    def rewrite(
        self, batch_no: int, ranges: Collection[int], df: DataFrame, remarks: dict
    ) -> None:
        """Overwrite the given range partitions with ``df``, leaving the files of other ranges untouched."""
        self._add_part(
            batch_no,
            self._cleared(self._state(batch_no)["layout"], ranges),
            df,
            remarks,
        )

    def start_over(
        self,
        batch_no: int,
        df: DataFrame,
        reference_df: DataFrame,
        n_bytes: int,
        remarks: dict,
    ) -> None:
        """Overwrite the whole table with ``df``, deriving new ranges from ``reference_df`` and its size ``n_bytes``."""
        ranges = [FIRST_RANGE, *self._cuts(reference_df, n_bytes)]
        self._add_part(batch_no, {start: {} for start in ranges}, df, remarks)

    def _is_large(self, folder_sizes: dict[str, int]) -> bool:
        return self._id is not None and sum(folder_sizes.values()) > 2 * BYTES_PER_RANGE

    def _cuts(self, df: DataFrame, n_bytes: int) -> list[int]:
        return (
            compute_range_boundaries(df, self._id, math.ceil(n_bytes / BYTES_PER_RANGE))
            if n_bytes > BYTES_PER_RANGE
            else []
        )

    def _cleared(self, layout: Layout, ranges: Collection[int]) -> Layout:
        """Return the layout with ``ranges`` emptied for a rewrite, splitting any of them that are oversized."""
        oversized = {start for start in ranges if self._is_large(layout[start])}
        starts = sorted(layout)
        boundaries = self._cuts(
            self._rows(layout, oversized),
            sum(sum(layout[start].values()) for start in oversized),
        )
        split_points = [
            boundary
            for boundary in boundaries
            if starts[bisect_right(starts, boundary) - 1] in oversized
        ]
        return layout | {start: {} for start in (*ranges, *split_points)}

    def _ranged(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add the range partition column and rebalance so that each range is written as a few files.

        Spark can't split a single shuffle block, and adjacent rows often share a range. Each range is therefore
        salted into slices, which Spark coalesces up to its advisory partition size.
        """
        ranged_df = df.withColumn(_RANGE, assign_range(self._id, layout))
        if len(layout) == 1:
            return ranged_df
        salted_df = ranged_df.withColumn(
            _SLICE, F.pmod(F.xxhash64(self._id), F.lit(SLICES_PER_RANGE))
        )
        return salted_df.hint("rebalance", _RANGE, _SLICE).drop(_SLICE)

    def _add_part(
        self, batch_no: int, layout: Layout, df: DataFrame, remarks: dict
    ) -> tuple[Layout, Layout]:
        """Write and publish a part on top of ``layout``. Return the layouts of the full table and the new part."""
        spark = self.warehouse.spark
        part = self._store.draft(self.name, f"batch{batch_no}")
        self._ranged(df, layout).write.parquet(part.path, partitionBy=[_RANGE])
        added = {
            int(name.removeprefix(f"{_RANGE}=")): {
                part.folder: files.size(spark, f"{part.path}/{name}")
            }
            for name in files.list_names(spark, part.path)
            if name.startswith(_RANGE)
        }
        layout = {
            start: folders | added.get(start, {}) for start, folders in layout.items()
        }
        table_spec = {"schema": self.schema, "keys": self.keys, "fold": self.fold}
        self._store.publish(
            part,
            {
                "table": table_spec,
                "batch_no": batch_no,
                "layout": layout,
                "remarks": remarks,
            },
        )
        return layout, added


def build_sum_expressions(*columns: str) -> list[str]:
    """Build SQL aggregate expressions that sum each column."""
    return [f"sum({name}) AS {name}" for name in columns]


def latest(order: str, *columns: str) -> list[str]:
    """Build SQL aggregate expressions that take ``order`` and ``columns`` from the row with the highest ``order``."""
    names = (order, *columns)
    return [
        f"max_by(struct({', '.join(names)}), {order}).{name} AS {name}"
        for name in names
    ]
