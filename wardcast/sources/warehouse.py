"""A directory of versioned Parquet tables with atomic overwrites.

Every write goes to a new version directory, ``<root>/<table>/<number>-<tag>-<random>``. Once the write is complete
and validated, the version is published by an adjacent marker file containing its schema. Readers use the latest
published version, so an interrupted or failed job leaves the previous version intact, and a job can read the
table it is overwriting. If two jobs write the same table concurrently, the later one fails.

Related tables are written as one set, under ``<root>/_sets/<random>``. Their markers take effect only once
the set's single commit file exists, so readers see either all of the old tables or all of the new ones.

This module never deletes data; ``superseded`` lists the directories that a retention policy may expire.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast.functions.text import quoted
from wardcast.runtime import new_shared_path, run_concurrently
from wardcast.sources import files

log = logging.getLogger(__name__)

Tables = dict[str, DataFrame]

_NAME_PATTERN = re.compile(r"[A-Za-z]\w*")
_MARKER_PATTERN = re.compile(
    r"_(?P<number>\d+)-(?P<tag>\w+)-(?P<id>\w+)\.(?P<kind>published|member)"
)
_DROPPED = "dropped"
_SET_MEMBER = "set_member"


@dataclass(frozen=True)
class TableVersion:
    """One version of a table. The tag identifies the version's source or purpose."""

    root: str
    table: str
    number: int
    tag: str
    write_id: str
    in_set: bool = False

    @property
    def folder(self) -> str:
        return f"{self.number:09d}-{self.tag}-{self.write_id}"

    @property
    def marker_path(self) -> str:
        return f"{self.root}/{self.table}/_{self.folder}.{'member' if self.in_set else 'published'}"

    @property
    def set_path(self) -> str:
        return f"{self.root}/_sets/{self.write_id}"

    @property
    def path(self) -> str:
        if self.in_set:
            return f"{self.set_path}/{_SET_MEMBER}={self.table}"
        return f"{self.root}/{self.table}/{self.folder}"


class Warehouse:
    """Manages the tables under ``root``, which defaults to a new path in the session's shared directory.

    Written tables are labelled with ``tag`` so that a restarted run can recognise its own output.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, tag: str = "table"
    ):
        self.spark = spark
        self.tag = tag
        self.root = str(root) if root else new_shared_path(spark)

    def path(self, *segments: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root, *segments))

    def _marked(self, name: str) -> list[TableVersion]:
        """List the versions that have a marker file, oldest first, including those in uncommitted sets."""
        markers = filter(
            None,
            map(
                _MARKER_PATTERN.fullmatch, files.list_names(self.spark, self.path(name))
            ),
        )
        return [
            TableVersion(
                self.root,
                name,
                int(marker["number"]),
                marker["tag"],
                marker["id"],
                marker["kind"] == "member",
            )
            for marker in markers
        ]

    def versions(self, name: str) -> Iterator[TableVersion]:
        """Yield the published versions of a table, newest first."""
        for version in reversed(self._marked(name)):
            if not version.in_set or files.exists(
                self.spark, f"{version.set_path}/_committed"
            ):
                yield version

    def current(self, name: str) -> TableVersion | None:
        """Return the latest published version, or ``None`` if the table doesn't exist."""
        latest_version = next(self.versions(name), None)
        return (
            latest_version
            if latest_version and latest_version.tag != _DROPPED
            else None
        )

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.current(name) is not None

    def has_finished(self, *names: str) -> bool:
        """Return whether all the given tables exist and were written with this warehouse's tag."""
        return all(
            version and version.tag == self.tag for version in map(self.current, names)
        )

    def tables(self) -> list[str]:
        """List the names of all tables."""
        return [
            name
            for name in files.list_names(self.spark, self.root)
            if _NAME_PATTERN.fullmatch(name) and self.exists(name)
        ]

    def _required(self, name: str) -> tuple[TableVersion, StructType]:
        version = self.current(name)
        if version is None:
            raise LookupError(f"there is no table {name!r} in {self.root}")
        schema_json = self.note(version)
        return version, (
            StructType.fromJson(schema_json)
            if schema_json
            else self.spark.read.parquet(version.path).schema
        )

    def _read(self, version: TableVersion, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(version.path)
            .selectExpr(*map(quoted, schema.names))
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self._read(*self._required(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        check: Callable[[DataFrame], object] | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Atomically overwrite a table with ``df`` and return the table as written.

        ``check`` validates the written rows before they are published. If it raises, the table is unchanged.
        """
        draft = self.draft(name, self.tag)
        df.write.parquet(draft.path, partitionBy=list(partition_by))
        written_df = self._read(draft, df.schema)
        if check:
            check(written_df)
        self._require_newest(draft)
        self.publish(draft, written_df.schema.jsonValue())
        return written_df

    def replace_all(
        self, tables: Tables, check: Callable[[Tables], object] | None = None
    ) -> Tables:
        """Overwrite several tables in one atomic commit, after all are written and validated."""
        drafts = self._draft_set(tables)
        run_concurrently(
            self.spark,
            [
                partial(tables[draft.table].write.parquet, draft.path)
                for draft in drafts
            ],
        )
        return self._commit(
            {draft: tables[draft.table].schema for draft in drafts}, check
        )

    def replace_split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: dict[str, Sequence[str]],
        check: Callable[[Tables], object] | None = None,
    ) -> Tables:
        """Like ``replace_all``, but in a single pass that routes each row to the table named by ``target_table``.

        ``columns_by_table`` maps each output table to its columns. Rows that match no listed table are dropped.
        """
        drafts = self._draft_set(columns_by_table)
        routed_df = df.withColumn(_SET_MEMBER, target_table).filter(
            target_table.isin(*columns_by_table)
        )
        routed_df.write.parquet(drafts[0].set_path, partitionBy=[_SET_MEMBER])
        schemas = {
            draft: StructType(
                [df.schema[name] for name in columns_by_table[draft.table]]
            )
            for draft in drafts
        }
        for draft in drafts:
            if not files.exists(self.spark, draft.path):
                df.limit(0).write.parquet(draft.path)
        return self._commit(schemas, check)

    def _draft_set(self, names: Iterable[str]) -> list[TableVersion]:
        write_id = uuid.uuid4().hex
        return [
            replace(self.draft(name, self.tag), write_id=write_id, in_set=True)
            for name in names
        ]

    def _commit(
        self,
        schemas: dict[TableVersion, StructType],
        check: Callable[[Tables], object] | None,
    ) -> Tables:
        written_tables = {
            draft.table: self._read(draft, schema) for draft, schema in schemas.items()
        }
        if check:
            check(written_tables)
        for draft in schemas:
            self._require_newest(draft)
            self.publish(draft, written_tables[draft.table].schema.jsonValue())
        files.write_file(self.spark, f"{next(iter(schemas)).set_path}/_committed")
        return written_tables

    def _require_newest(self, draft: TableVersion) -> None:
        if any(version.number >= draft.number for version in self._marked(draft.table)):
            raise RuntimeError(
                f"another job has replaced {draft.table!r} in the meantime"
            )

    def expose(self, database: str, names: Iterable[str]) -> None:
        """Register the current versions of the given tables in the Spark catalog as views in ``database``."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
            args={"database": database},
        )
        for name in names:
            version, schema = self._required(name)
            query = f"SELECT {', '.join(map(quoted, schema.names))} FROM parquet.{quoted(version.path)}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{quoted(name)} AS {query}"
            )

    def drop(self, name: str) -> None:
        """Soft-delete a table, if it exists, by publishing a tombstone version."""
        if self.exists(name):
            self.publish(self.draft(name, _DROPPED), {})

    def superseded(self, name: str) -> list[str]:
        """Return the paths of the table's earlier versions, which are no longer visible to new readers."""
        return [
            version.path
            for version in list(self.versions(name))[1:]
            if version.tag != _DROPPED
        ]

    def draft(
        self, name: str, tag: str, version_number: int | None = None
    ) -> TableVersion:
        """Create an unpublished version without writing anything. Defaults to the next version number."""
        if version_number is None:
            version_number = (
                max((version.number for version in self._marked(name)), default=0) + 1
            )
        return TableVersion(self.root, name, version_number, tag, uuid.uuid4().hex[:8])

    def publish(self, draft: TableVersion, metadata: dict) -> None:
        """Write the marker file for a fully written draft, storing the metadata needed to read it."""
        files.write_file(self.spark, draft.marker_path, json.dumps(metadata))
        log.info("published %s", draft.path)

    def note(self, version: TableVersion) -> dict:
        """Read the metadata from a version's marker file."""
        return json.loads(files.read_file(self.spark, version.marker_path) or "{}")

    def report(self, report_name: str, **metrics: object) -> None:
        """Log a job's metrics and save them as a JSON file under ``_reports``."""
        metrics_json = json.dumps(metrics, default=str)
        log.info("%s: %s", report_name, metrics_json)
        file_name = f"{report_name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
        files.write_file(self.spark, self.path("_reports", file_name), metrics_json)
