"""Named Parquet tables that never expose an interrupted write as complete.

Each table is an external table in Spark's catalog. A small manifest next to its files records the
location of the committed data, so a later session can find it even with an empty catalog. Each
table supports only one writer at a time.
"""

import hashlib
import re
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketpanel.errors import StoreError
from marketpanel.sources.files import HadoopFileSystem
from marketpanel.sources.scratch import create_scratch_folder

# Takes the existing rows and the updates, and returns the rows that replace the existing ones.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass
class _Manifest:
    columns: dict[str, str]
    partition_by: str | None = None
    copy: str = "a"
    version: int = 0
    last_change: int | None = None
    unfinished: list[str] = field(default_factory=list)

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


class Store:
    """Manages the tables under `root`, registered in the catalog as `<database>.<name>`.

    With `as_views`, they are registered as session-scoped temp views named `<database>_<name>`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        as_views: bool = False,
    ):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.qualify(root)
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = _validate_identifier(database or f"marketpanel_{digest[:12]}")
        self.as_views = as_views

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty, application-scoped store that leaves no persistent catalog entries."""
        is_persistent = spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        return cls(spark, create_scratch_folder(spark), as_views=is_persistent)

    def folder(self, name: str) -> str:
        """Return a path in the store for a non-table artifact, such as an export or a model."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists, ignoring files from an interrupted first write."""
        return self._manifest(name) is not None

    def read(self, name: str, without: Iterable[object] = ()) -> DataFrame:
        """A table by name, less the partitions in `without`, which may be half-written."""
        manifest = self._manifest(name)
        if manifest is None:
            raise StoreError(f"there is no table {name} in {self.root}")
        excluded = _partition_names(without)
        unfinished = sorted(set(manifest.unfinished) - set(excluded))
        if unfinished:
            raise StoreError(
                f"partitions {unfinished} of {name} are half-written; rerun its job"
            )
        df = self.spark.table(self._publish(name, manifest)).select(*manifest.columns)
        if excluded:
            df = df.where(~col(manifest.partition_by).cast("string").isin(excluded))
        return df

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        change_id: int | None = None,
    ) -> DataFrame:
        """Create or overwrite a table with `rows` and return the stored result.

        Writes alternate between two directories, so the previous version stays readable until the
        new one is committed, and `rows` may be derived from it.
        """
        manifest = _Manifest(dict(rows.dtypes), partition_by, last_change=change_id)
        if previous := self._manifest(name):
            manifest.copy = "b" if previous.copy == "a" else "a"
            manifest.version = previous.version
        _overwrite(rows, self._location(name, manifest), partition_by)
        self._save(name, manifest)
        return self.read(name)

    def create_if_absent(self, name: str, rows: DataFrame) -> DataFrame:
        """Create the table from `rows` if it does not exist, and return its contents."""
        return self.read(name) if self.exists(name) else self.replace(name, rows)

    def merge(
        self,
        name: str,
        updates: DataFrame,
        combine: CombineFn,
        change_id: int | None = None,
    ) -> DataFrame:
        """Atomically merge `updates` into a table using `combine`.

        Repeating the latest `change_id` is a no-op, so a replayed batch is not counted twice.
        """
        manifest = self._manifest(name)
        if manifest and change_id is not None and manifest.last_change == change_id:
            return self.read(name)
        existing = self.read(name) if manifest else updates.limit(0)
        return self.replace(name, combine(existing, updates), change_id=change_id)

    def replace_partitions(
        self, name: str, rows: DataFrame, column: str, values: Iterable[object]
    ) -> None:
        """Overwrite the partitions listed in `values`, truncating any that receive no rows."""
        manifest = self._manifest(name)
        if manifest is None:
            manifest = _Manifest(dict(rows.dtypes), column)
            _overwrite(rows.limit(0), self._location(name, manifest), column)
        if manifest.partition_by != column:
            raise StoreError(f"the table {name} is not partitioned by {column}")
        location = self._location(name, manifest)
        partitions = _partition_names(values)
        paths = [f"{location}/{column}={partition}" for partition in partitions]
        old_files = {
            path: self.files.first_match(f"{path}/*.parquet") for path in paths
        }

        other_unfinished = sorted(set(manifest.unfinished) - set(partitions))
        manifest.unfinished = other_unfinished + partitions
        self._save(name, manifest)
        _overwrite(rows.select(*manifest.columns), location, column, mode="dynamic")
        for path, old_file in old_files.items():
            # Dynamic partition overwrite skips partitions that receive no rows.
            if old_file and self.files.exists(old_file):
                _overwrite(rows.limit(0).drop(column), path)
        manifest.unfinished = other_unfinished
        self._save(name, manifest)
        self._publish(name, manifest)

    def merge_partitions(
        self,
        name: str,
        updates: DataFrame,
        combine: CombineFn,
        column: str,
        laid_out: bool = False,
    ) -> list[object]:
        """Merge `updates`, rewriting only the affected partitions, and return their values.

        Those partitions are backed up first, and the next merge restores them if this one is
        interrupted. `combine` must be idempotent. Set `laid_out` if its result is already
        partitioned by `column`, to avoid another shuffle.
        """

        def apply_updates(existing: DataFrame) -> DataFrame:
            merged = combine(existing, updates)
            return merged if laid_out else merged.hint("rebalance", column)

        affected = sorted(row[0] for row in updates.select(column).distinct().collect())
        manifest = self._manifest(name)
        if manifest is None:
            self.replace(name, apply_updates(updates.limit(0)), column)
            return affected

        backup = self.folder(f"{name}/backup")
        reader = self.spark.read.schema(manifest.schema)
        if manifest.unfinished:
            self.replace_partitions(
                name, reader.parquet(backup), column, manifest.unfinished
            )
        _overwrite(self.read(name).where(col(column).isin(affected)), backup)
        self.replace_partitions(
            name, apply_updates(reader.parquet(backup)), column, affected
        )
        return affected

    def _publish(self, name: str, manifest: _Manifest) -> str:
        """Register the table's current location in the catalog and return its qualified name."""
        location = self._location(name, manifest)
        if self.as_views:
            view = f"{self.database}_{name}"
            self.spark.read.schema(manifest.schema).parquet(
                location
            ).createOrReplaceTempView(view)
            return view

        catalog = self.spark.catalog
        table = f"`{self.database}`.`{name}`"
        description = f"version {manifest.version} of {location}"
        if catalog.tableExists(table):
            entry = catalog.getTable(table)
            if entry.description == description:
                catalog.refreshTable(table)
                return table
            if entry.tableType != "EXTERNAL" or self.folder(name) not in (
                entry.description or ""
            ):
                raise StoreError(f"the catalog already has a table {table} of its own")
            self.spark.sql(f"DROP TABLE {table}")

        column = manifest.partition_by
        partition_clause = f"PARTITIONED BY (`{column}`)" if column else ""
        db_location = _quote_literal(self.folder("_database"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {db_location}"
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({manifest.schema}) USING parquet {partition_clause} "
            f"LOCATION {_quote_literal(location)} COMMENT {_quote_literal(description)}"
        )
        if column:
            catalog.recoverPartitions(table)
        return table

    def _location(self, name: str, manifest: _Manifest) -> str:
        return self.folder(f"{name}/{manifest.copy}")

    def _manifest(self, name: str) -> _Manifest | None:
        content = self.files.read_json(
            self.folder(f"{_validate_identifier(name)}/manifest.json")
        )
        return _Manifest(**content) if content else None

    def _save(self, name: str, manifest: _Manifest) -> None:
        manifest.version += 1
        self.files.write_json(self.folder(f"{name}/manifest.json"), asdict(manifest))


def _overwrite(
    rows: DataFrame, path: str, partition_by: str | None = None, mode: str = "static"
) -> None:
    writer = rows.write.option("partitionOverwriteMode", mode)
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is no name of lower-case letters, digits and underscores"
        )
    return name


def _partition_names(values: Iterable[object]) -> list[str]:
    names = [str(value) for value in values]
    for name in names:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
            raise ValueError(f"{name!r} cannot name a partition folder")
    return names


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
