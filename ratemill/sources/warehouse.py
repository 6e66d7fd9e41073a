"""Parquet tables with atomic commits.

A table is split into partitions of bounded size, and one manifest file lists the folders in each. A write puts the
affected partitions in new folders and then swaps the manifest, so a read is a plain scan of either the old snapshot
or the new one. Replaced folders are retained until the next commit. Each table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill.context import ALL_DATES, Period
from ratemill.operators.relational import get_broadcast_threshold
from ratemill.schemas import STORED_TABLES, TableSpec
from ratemill.session import changed_settings
from ratemill.sources import files
from ratemill.sources.buckets import BUCKETED_JOIN_SETTINGS, BucketSpec
from ratemill.sources.datasets import dataset_path
from ratemill.sources.layout import (
    BUCKET_BYTES,
    SINGLE_PARTITION_EXPR,
    YEARS_PER_BUCKET,
    Folders,
    TableManifest,
)
from ratemill.sources.tasks import (
    NARROW_ROW_BYTES,
    estimate_memory_bytes,
    limit_task_size,
    estimate_task_count,
)

Listener = Callable[[str, str], None]

# Skip memory estimation for files that would fit in one task even after expanding by this factor.
_MAX_EXPANSION_FACTOR = 256


class Table:
    """A warehouse table. If no schema is declared, it is inferred from the DataFrame written to it."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec | str):
        if isinstance(spec, str):
            spec = next(
                (candidate for candidate in STORED_TABLES if candidate.name == spec),
                TableSpec(spec, columns=""),
            )
        self.spec = spec
        self.location = warehouse.locations.get(
            spec.name, f"{warehouse.root}/{spec.name}"
        )
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._columns = spec.stored_columns
        self._data = f"{self.location}/data"
        self._pointer_path = f"{self.location}/current.json"

    def pointer(self) -> TableManifest:
        if not files.exists(self._spark, self._pointer_path):
            return TableManifest(bucket_bytes=self._warehouse.bucket_bytes).laid_out(
                self.spec, 0
            )
        return TableManifest(**files.read_json(self._spark, self._pointer_path))

    def read(
        self, period: Period = ALL_DATES, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the committed rows, optionally limited to `partitions`. Years outside `period` are pruned."""
        df = self._remembered("rows", self._open)
        if self.spec.dated_by:
            year_expr = (
                f"part % {YEARS_PER_BUCKET}" if self.spec.is_cut_by_year else "year"
            )
            df = df.filter(
                F.expr(year_expr).isNull() | period.has_year(year_expr)
            ).drop("year")
        return (df if partitions is None else _filter_partitions(df, partitions)).drop(
            "part"
        )

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def last_id(self) -> int:
        """Return the id high-water mark. Each commit stores it, so only a newly adopted dataset needs a scan."""

        def compute_last_id(manifest: TableManifest) -> int:
            if manifest.last_id is None and manifest.adopted:
                return self.read().agg(F.max(self.spec.numbered_by)).first()[0] or 0
            return manifest.last_id or 0

        return self._remembered("last_id", compute_last_id)

    def narrow_size(self, period: Period = ALL_DATES) -> int:
        """Estimate the in-memory bytes of a few key and numeric columns of `read(period)`; 0 if the table is tiny."""

        def estimate_size(manifest: TableManifest) -> int:
            return (
                0
                if _fits_single_task(manifest)
                else self.read(period).count() * NARROW_ROW_BYTES
            )

        years = [day and day.year for day in (period.start, period.end)]
        return self._remembered(f"narrow_size {years}", estimate_size)

    def partitions_of(self, keys: DataFrame) -> list[int]:
        """Return the partitions that the given keys map to."""
        partition_expr = self.pointer().partition
        return (
            [0]
            if partition_expr == SINGLE_PARTITION_EXPR
            else keys.agg(F.collect_set(F.expr(partition_expr))).first()[0]
        )

    def rows_on_disk(self) -> int:
        """Count the rows in all retained files, including replaced files and any adopted dataset still referenced."""
        paths = [
            path
            for path in (self._data, self.pointer().adopted)
            if path and files.exists(self._spark, path)
        ]
        reader = self._spark.read.schema(self.read().schema)
        return reader.parquet(
            *map(files.as_glob, paths), recursiveFileLookup=True
        ).count()

    def unused_folders(self) -> list[str]:
        """List folders the manifest doesn't reference. A run cleans up only its own, so earlier runs may leave some."""
        manifest = self.pointer()
        return [
            f"{self._data}/{write_dir}/{part_dir}"
            for write_dir in files.list_names(self._spark, self._data)
            for part_dir in files.list_names(self._spark, f"{self._data}/{write_dir}")
            if not manifest.holds(
                part_dir.removeprefix("part="), write_dir.removeprefix("write=")
            )
        ]

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write rows without exposing them to readers, so they can be validated or counted before a commit."""
        self._columns = self._columns or df.schema.toNullable().toDDL()
        staged = self._shuffle_and_write(df, self.pointer())
        self._warehouse.listener("staged", self.spec.name)
        return staged

    def stage_without(self, keys: DataFrame, condition: str = "true") -> StagedWrite:
        """Stage a rewrite of the partitions that `keys` map to, dropping rows that match a key and meet `condition`.

        The join keys are the columns shared by the table and `keys`, and must have the same types. Buckets that fit
        in one task are joined and written individually, with no shuffle. Larger buckets are split across tasks.
        """
        manifest = self.pointer()
        partitions = (
            self.partitions_of(keys) if manifest.folders or manifest.adopted else []
        )
        managed_folders = {
            part: manifest.folders[part]
            for part in map(str, partitions)
            if part in manifest.folders
        }
        adopted_path = (
            manifest.adopted if set(partitions).difference(manifest.rewritten) else None
        )
        pruned_manifest = replace(
            manifest, folders=managed_folders, adopted=adopted_path
        )
        max_bucket_bytes, total_bytes = self._weigh(pruned_manifest, partitions)
        if estimate_task_count(max_bucket_bytes) > 1:
            staged = self._keep_in_pieces(
                pruned_manifest, partitions, keys, condition, total_bytes
            )
        else:
            staged = self._keep_whole(pruned_manifest, partitions, keys, condition)
        return replace(staged, replaces=partitions)

    def commit(
        self, added: StagedWrite, retained: StagedWrite | None, label: str | None = None
    ) -> None:
        """Atomically commit the `added` and `retained` rows, or overwrite the table if `retained` is None.

        The same commit compacts the small folders of any partition that would otherwise have too many.
        """
        old_manifest = self.pointer()
        writes = [added, retained] if retained else [added]
        new_manifest = (
            old_manifest.changed(retained.folders, retained.replaces)
            if retained
            else old_manifest.emptied()
        )
        if small_folders := new_manifest.folders_to_fold(added.folders):
            writes.append(
                self._shuffle_and_write(
                    self._open(TableManifest(folders=small_folders)), new_manifest
                )
            )
            new_manifest = new_manifest.without(small_folders).changed(
                writes[-1].folders
            )
        new_manifest = new_manifest.changed(added.folders)
        if self.spec.numbered_by:
            max_id = added.rows.agg(F.max(self.spec.numbered_by)).first()[0] or 0
            new_manifest = replace(new_manifest, last_id=max(max_id, self.last_id()))
        if (
            len(new_manifest.rewritten) == new_manifest.buckets
            and not self.spec.is_cut_by_year
        ):
            new_manifest = new_manifest.emptied().changed(new_manifest.folders)
        if self.spec.bucketed_by and new_manifest.is_outgrown:
            rebucketed_manifest = new_manifest.laid_out(
                self.spec, new_manifest.stored_bytes
            )
            writes.append(
                self._shuffle_and_write(self._open(new_manifest), rebucketed_manifest)
            )
            new_manifest = rebucketed_manifest.changed(writes[-1].folders)
            new_manifest = replace(new_manifest, sized_for=new_manifest.stored_bytes)
        self._switch(replace(new_manifest, label=label), writes)

    def adopt(self, path: str) -> None:
        """Register an existing Parquet dataset as the table's content, without copying or ever modifying it."""
        manifest = TableManifest(bucket_bytes=self._warehouse.bucket_bytes).laid_out(
            self.spec, files.size(self._spark, path)
        )
        self._switch(replace(manifest, adopted=path))

    def create_if_missing(self) -> None:
        if not (manifest := self.pointer()).commit:
            self._switch(manifest)

    def _switch(
        self, new_manifest: TableManifest, writes: Collection[StagedWrite] = ()
    ) -> None:
        """Commit a manifest, then delete this run's folders that neither it nor the previous manifest references."""
        old_manifest, new_manifest = self.pointer(), replace(
            new_manifest, commit=uuid.uuid4().hex, columns=self._columns
        )
        files.replace_json(self._spark, self._pointer_path, asdict(new_manifest))
        run_writes = [*self._warehouse.written.get(self.location, ()), *writes]
        retained_writes = (
            staged.trimmed_to(old_manifest, new_manifest) for staged in run_writes
        )
        self._warehouse.written[self.location] = [
            staged for staged in retained_writes if staged.folders
        ]
        for callback in self._warehouse.followers:
            callback(self.spec.name)
        self._warehouse.listener("committed", self.spec.name)

    def _weigh(
        self, manifest: TableManifest, partitions: Collection[int]
    ) -> tuple[int, int]:
        """Estimate the in-memory bytes of `partitions` as (largest bucket or year, total); zeros if they are tiny."""
        if _fits_single_task(manifest):
            return 0, 0
        df = _filter_partitions(self._open(manifest), partitions)
        bucket = F.expr(
            f"part div {YEARS_PER_BUCKET}" if self.spec.yearly_buckets else "part"
        )
        sizes_df = df.groupBy(bucket).agg(estimate_memory_bytes(df).alias("size"))
        return tuple(
            sizes_df.selectExpr(
                "zeroifnull(max(size))", "zeroifnull(sum(size))"
            ).first()
        )

    def _keep_in_pieces(
        self,
        manifest: TableManifest,
        partitions: Collection[int],
        keys: DataFrame,
        condition: str,
        total_bytes: int,
    ) -> StagedWrite:
        """Sort and write only the unmatched rows. A small key set is broadcast to drop matches before any shuffle."""
        df = _filter_partitions(self._open(manifest), partitions)
        join_keys_df = keys.select(
            *(name for name in keys.columns if name in df.columns)
        )
        key_bytes = join_keys_df.agg(estimate_memory_bytes(join_keys_df)).first()[0]
        keys = keys.hint(
            "broadcast" if key_bytes <= get_broadcast_threshold(df) else "shuffle_hash"
        )
        with limit_task_size(self._spark, total_bytes + key_bytes):
            return self._shuffle_and_write(_anti_join(df, keys, condition), manifest)

    def _keep_whole(
        self,
        manifest: TableManifest,
        partitions: Collection[int],
        keys: DataFrame,
        condition: str,
    ) -> StagedWrite:
        """Write the unmatched rows with one task per bucket. Unbucketed rows are shuffled once."""
        bucket_column = self.spec.bucketed_by
        managed_folders = manifest.folders
        unbucketed_manifest = replace(
            manifest, folders={} if bucket_column else managed_folders
        )
        with ExitStack() as stack:
            retained_dfs = []
            if bucket_column and managed_folders:
                folders = [
                    {"write": write, "part": part}
                    for part, writes in managed_folders.items()
                    for write in writes
                ]
                bucketed_scan = BucketSpec(bucket_column, manifest.buckets).opened(
                    self._spark, self._data, manifest.columns, folders
                )
                unmatched_df = _anti_join(
                    stack.enter_context(bucketed_scan), keys.hint("merge"), condition
                )
                retained_dfs.append(self._placed(unmatched_df, manifest))
            if unbucketed_manifest.folders or unbucketed_manifest.adopted:
                df = _filter_partitions(self._open(unbucketed_manifest), partitions)
                if manifest.partition != SINGLE_PARTITION_EXPR:
                    stack.enter_context(
                        changed_settings(self._spark, BUCKETED_JOIN_SETTINGS)
                    )
                    df, keys = df.repartition("part"), keys.withColumn(
                        "part", F.expr(manifest.partition)
                    )
                retained_dfs.append(
                    self._placed(_anti_join(df, keys, condition), manifest)
                )
            return (
                self._write(reduce(DataFrame.union, retained_dfs), manifest)
                if retained_dfs
                else StagedWrite(self)
            )

    def _placed(self, df: DataFrame, manifest: TableManifest) -> DataFrame:
        """Conform to the table schema and add `part`. Dated tables also get `year`, for Parquet data skipping."""
        year_column = {"year": F.year(self.spec.dated_by)} if self.spec.dated_by else {}
        return _conform_to_schema(df, self._columns).withColumns(
            {**year_column, "part": F.expr(manifest.partition)}
        )

    def _shuffle_and_write(self, df: DataFrame, manifest: TableManifest) -> StagedWrite:
        output_df = self._placed(df, manifest)
        return self._write(
            (
                output_df
                if manifest.partition == SINGLE_PARTITION_EXPR
                else output_df.hint("rebalance", "part")
            ),
            manifest,
        )

    def _write(self, df: DataFrame, manifest: TableManifest) -> StagedWrite:
        folder = files.UniqueFolder(self._spark, self._data, "write=")
        sort_columns = (
            ["year", *self.spec.sorted_by]
            if self.spec.dated_by
            else self.spec.sorted_by
        )
        with limit_task_size(df.sparkSession):
            if bucket_column := self.spec.bucketed_by:
                BucketSpec(bucket_column, manifest.buckets).write(
                    df, folder.path, sort_columns or [bucket_column], ["part"]
                )
            elif manifest.partition == SINGLE_PARTITION_EXPR:
                df.drop("part").write.parquet(f"{folder.path}/part=0")
            else:
                df.sortWithinPartitions("part", *sort_columns).write.parquet(
                    folder.path, "append", partitionBy="part"
                )
        folder_sizes = {
            part_dir.removeprefix("part="): {
                folder.unique_name: files.size(self._spark, f"{folder.path}/{part_dir}")
            }
            for part_dir in files.list_names(self._spark, folder.path)
        }
        return StagedWrite(self, folder_sizes, folder)

    def _remembered[T](self, name: str, compute: Callable[[TableManifest], T]) -> T:
        """Return the result of `compute`, cached under `name` until the next commit."""
        manifest = self.pointer()
        cache_key = (self.location, self._columns, name)
        cached = self._warehouse.remembered.get(cache_key)
        if cached is None or cached[0] != manifest.commit:
            cached = self._warehouse.remembered[cache_key] = manifest.commit, compute(
                manifest
            )
        return cached[1]

    def _open(self, manifest: TableManifest) -> DataFrame:
        schema_ddl = self._columns or manifest.columns
        if not schema_ddl:
            raise FileNotFoundError(f"Nothing has been written to {self.location}")
        if self.spec.dated_by:
            schema_ddl += ", year int"
        scans = []
        if paths := [
            f"{self._data}/write={w}/part={part}"
            for part, writes in manifest.folders.items()
            for w in writes
        ]:
            reader = self._spark.read.schema(
                f"{schema_ddl}, write string, part int"
            ).option("basePath", self._data)
            scans.append(reader.parquet(*paths).drop("write"))
        if manifest.adopted:
            adopted_df = self._spark.read.schema(schema_ddl).parquet(manifest.adopted)
            adopted_df = adopted_df.withColumn("part", F.expr(manifest.partition))
            scans.append(adopted_df.filter(~F.col("part").isin(*manifest.rewritten)))
        return reduce(
            DataFrame.union,
            scans
            or [
                _conform_to_schema(
                    self._spark.range(1).filter("false"), f"{schema_ddl}, part int"
                )
            ],
        )


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written but not yet committed, and the partitions they replace."""

    table: Table
    folders: Folders = field(default_factory=dict)
    folder: files.UniqueFolder | None = None
    replaces: Collection[int] = ()

    @property
    def rows(self) -> DataFrame:
        """The staged rows. For a bucketed table, read them before the commit, which may rebucket them."""
        df = self.table._open(TableManifest(folders=self.folders)).drop("part")
        return df.drop("year") if self.table.spec.dated_by else df

    def overwrite(self, label: str | None = None) -> None:
        """Replace the whole table."""
        self.table.commit(self, None, label)

    def overwrite_partitions(
        self, partitions: Collection[int], label: str | None = None
    ) -> None:
        """Commit the staged rows, replacing all existing rows in `partitions`."""
        self.table.commit(self, StagedWrite(self.table, replaces=partitions), label)

    def append(self, label: str | None = None) -> None:
        """Append the staged rows alongside the table's existing files."""
        self.table.commit(self, StagedWrite(self.table), label)

    def upsert(self, *key_columns: str, label: str | None = None) -> None:
        """Insert the staged rows, replacing existing rows that match on `key_columns`."""
        self.replace(self.rows.select(*key_columns), label=label)

    def replace(self, keys: DataFrame, label: str | None = None) -> None:
        """Insert the staged rows and delete existing rows that match `keys`, even those with no staged replacement."""
        self.table.commit(self, self.table.stage_without(keys), label)

    def discard(self) -> None:
        """Delete the staged files without committing them."""
        self.trimmed_to()

    def trimmed_to(self, *manifests: TableManifest) -> StagedWrite:
        """Delete the folders that none of the manifests references, and return a staged write of the rest."""
        referenced_parts = {
            part
            for part in self.folders
            if any(
                manifest.holds(part, self.folder.unique_name) for manifest in manifests
            )
        }
        if referenced_parts:
            for part in self.folders.keys() - referenced_parts:
                self.folder.remove_child(f"part={part}")
        elif self.folder:
            self.folder.remove()
        return replace(
            self, folders={part: self.folders[part] for part in referenced_parts}
        )


@dataclass(frozen=True)
class Warehouse:
    """The tables of one deployment, each stored in `<root>/<name>` unless overridden in `locations`.

    A bucketed table gets one bucket per `bucket_bytes`, fixed at table creation, and gains buckets as it grows.
    `listener` is called with `"staged"` or `"committed"` and the table name after each such event. Each callback in
    `followers` is called with the table name after a commit.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    listener: Listener = lambda event, table_name: None
    bucket_bytes: int = BUCKET_BYTES
    followers: list[Callable[[str], None]] = field(
        default_factory=list, repr=False, compare=False
    )
    written: dict[str, list[StagedWrite]] = field(
        default_factory=dict, repr=False, compare=False
    )
    remembered: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def table(self, spec: TableSpec | str) -> Table:
        return Table(self, spec)

    def read(self, spec: TableSpec | str, period: Period = ALL_DATES) -> DataFrame:
        return self.table(spec).read(period)

    def stage(self, spec: TableSpec | str, df: DataFrame) -> StagedWrite:
        return self.table(spec).stage(df)

    def adopt(self, folder: str, *specs: TableSpec) -> Warehouse:
        """Initialize the given tables from the datasets of the same names in `folder`."""
        for spec in specs:
            self.table(spec).adopt(dataset_path(folder, spec))
        return self

    def table_names(self) -> list[str]:
        """List the tables that have at least one commit."""
        names = {*files.list_names(self.spark, self.root), *self.locations}
        return sorted(name for name in names if self.table(name).pointer().commit)

    def create_missing_tables(self) -> None:
        for spec in STORED_TABLES:
            self.table(spec).create_if_missing()


def _fits_single_task(manifest: TableManifest) -> bool:
    disk_bytes = manifest.stored_bytes + (manifest.sized_for if manifest.adopted else 0)
    return estimate_task_count(disk_bytes * _MAX_EXPANSION_FACTOR) <= 1


def _filter_partitions(df: DataFrame, partitions: Collection[int]) -> DataFrame:
    return df.filter(
        f"part in ({', '.join(map(str, partitions))})" if partitions else "false"
    )


def _anti_join(df: DataFrame, keys: DataFrame, condition: str) -> DataFrame:
    """Anti-join `df` with `keys`, using an outer join so Spark doesn't push it below the single shuffle of `df`."""
    join_columns = set(df.columns).intersection(keys.columns)
    join_condition = " and ".join(
        [*(f"{name} = _{name}" for name in sorted(join_columns)), condition]
    )
    flagged_keys_df = keys.withColumnsRenamed(
        {name: f"_{name}" for name in join_columns}
    ).withColumn("_matched", F.lit(True))
    return df.join(flagged_keys_df, F.expr(join_condition), "left").filter(
        "_matched is null"
    )


def _conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select, order and cast columns to match the schema. Missing columns are filled with null."""
    input_columns = set(df.columns)
    casts = (
        f"cast({f'`{c.name}`' if c.name in input_columns else 'null'} as {c.dataType.simpleString()}) as `{c.name}`"
        for c in StructType.fromDDL(schema_ddl)
    )
    return df.selectExpr(*casts)
