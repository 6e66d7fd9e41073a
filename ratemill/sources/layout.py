"""Table manifests: how a stored table is partitioned and which folders hold each partition."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import ceil

from ratemill.schemas import TableSpec
from ratemill.sources.buckets import MAX_BUCKETS, BucketSpec

BUCKET_BYTES = 256 << 20
MAX_FOLDERS = 16
SINGLE_PARTITION_EXPR = "0"
# For a table partitioned by both bucket and year, partition 32026 is bucket 3, year 2026.
YEARS_PER_BUCKET = 10_000

# Maps partition -> ID of each write that contains its rows -> size in bytes.
Folders = Mapping[str, Mapping[str, int]]


@dataclass(frozen=True)
class TableManifest:
    """A table's committed state. `commit` gets a new value on every change, and is None before the first.

    `partition` is the SQL expression for a row's partition. A partition not listed in `rewritten` includes its rows
    from the `adopted` dataset in addition to its `folders`. `sized_for` is the table size in bytes when the number
    of `buckets` was chosen. `label` lets a writer identify what the table was last synchronized with.
    """

    commit: str | None = None
    columns: str | None = None
    partition: str = SINGLE_PARTITION_EXPR
    buckets: int = 1
    bucket_bytes: int = BUCKET_BYTES
    sized_for: int = 0
    folders: Folders = field(default_factory=dict)
    adopted: str | None = None
    rewritten: Sequence[int] = ()
    last_id: int | None = None
    label: str | None = None

    @property
    def stored_bytes(self) -> int:
        return sum(sum(writes.values()) for writes in self.folders.values())

    @property
    def is_outgrown(self) -> bool:
        """Whether the buckets exceed twice their target size. Rebucketing only then keeps amortized cost constant."""
        threshold_bytes = 2 * max(self.sized_for, self.buckets * self.bucket_bytes)
        return self.stored_bytes > threshold_bytes and self.buckets < MAX_BUCKETS

    def laid_out(self, spec: TableSpec, size_bytes: int) -> TableManifest:
        """Return an empty manifest with enough buckets for a table of `size_bytes`."""
        num_buckets = (
            min(
                max(ceil(size_bytes / self.bucket_bytes), spec.fewest_buckets),
                MAX_BUCKETS,
            )
            if spec.bucketed_by
            else 1
        )
        partition_expr = (
            BucketSpec(spec.bucketed_by, num_buckets).number
            if num_buckets > 1
            else SINGLE_PARTITION_EXPR
        )
        if spec.is_cut_by_year:
            year_expr = (
                f"least(greatest(year({spec.dated_by}), 0), {YEARS_PER_BUCKET - 1})"
            )
            partition_expr = f"{partition_expr} * {YEARS_PER_BUCKET} + {year_expr}"
        return replace(
            self.emptied(),
            partition=partition_expr,
            buckets=num_buckets,
            sized_for=size_bytes,
        )

    def emptied(self) -> TableManifest:
        return replace(self, folders={}, adopted=None, rewritten=())

    def changed(self, added: Folders, replaced: Collection[int] = ()) -> TableManifest:
        """Return a manifest with the `added` folders and without the existing rows of the `replaced` partitions."""
        replaced = set(replaced)
        folders = {
            partition: writes
            for partition, writes in self.folders.items()
            if int(partition) not in replaced
        }
        folders |= {
            partition: {**folders.get(partition, {}), **writes}
            for partition, writes in added.items()
        }
        return replace(
            self,
            folders=folders,
            rewritten=sorted({*self.rewritten, *replaced}) if self.adopted else (),
        )

    def folders_to_fold(self, partitions: Collection[str]) -> Folders:
        """Return the small folders to compact for each of the given partitions that has reached `MAX_FOLDERS`."""
        return {
            partition: _select_folders_to_compact(self.folders[partition])
            for partition in partitions
            if len(self.folders.get(partition, ())) >= MAX_FOLDERS
        }

    def without(self, removed: Folders) -> TableManifest:
        """Return a manifest without the `removed` folders. All other rows, including adopted ones, are retained."""
        folders = {
            partition: {
                write_id: size
                for write_id, size in writes.items()
                if write_id not in removed.get(partition, ())
            }
            for partition, writes in self.folders.items()
        }
        return replace(self, folders=folders)

    def holds(self, partition: str, write_id: str) -> bool:
        return write_id in self.folders.get(partition, ())

    def partitions_changed_since(self, previous: TableManifest) -> set[int] | None:
        """Return the partitions that may have changed since `previous`, or None if all of them may have."""
        if (self.adopted, self.partition) != (previous.adopted, previous.partition):
            return None
        partitions = {*self.folders, *previous.folders}
        changed_partitions = {
            int(partition)
            for partition in partitions
            if self.folders.get(partition) != previous.folders.get(partition)
        }
        return changed_partitions | set(self.rewritten).symmetric_difference(
            previous.rewritten
        )


def _select_folders_to_compact(sizes: Mapping[str, int]) -> dict[str, int]:
    """Select at least two folders, repeatedly excluding the largest while it exceeds all smaller ones combined.

    This bounds write amplification: a row is rewritten only when its folder doubles, however many appends follow.
    """
    write_ids = sorted(sizes, key=sizes.get)
    while len(write_ids) > 2 and sizes[write_ids[-1]] > sum(
        map(sizes.get, write_ids[:-1])
    ):
        write_ids.pop()
    return {write_id: sizes[write_id] for write_id in write_ids}
