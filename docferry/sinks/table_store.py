"""Parquet tables with primary keys and atomic commits.

Plain Parquet has no transactions, and Spark cannot overwrite a folder that it is reading. Every
write therefore goes to a new folder, and a small versioned manifest lists each table's folders.
A commit publishes the next manifest version. Files are never modified or deleted.

Upserts are merge-on-read: only the incoming rows are written, as a *patch* that takes precedence at
read time. The write cost scales with the size of the change rather than the size of the table.
"""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from docferry.functions.columns import column, quoted
from docferry.operators.dedupe import deduplicate_by_key
from docferry.storage import Folder, to_arrow_table, unique_name

log = logging.getLogger(__name__)

# Tombstone flag: a patch row with this set deletes its key from the table.
DELETED = "_store_deleted"
# Minor compaction runs when a table's base folder count or patch count exceeds this limit.
MAX_FOLDERS = 24

# Holds the prefix of the row's random folder name, used to look up commit order in the manifest.
_ORIGIN = "_store_origin"


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer has already replaced the folders that a change would drop."""


@dataclass(frozen=True)
class Change:
    """Folders to ``add`` (new keys), to apply as a ``patch`` (any keys) and to ``drop``.

    Keys must be unique within each folder. A missing table is created from the ``create`` layout.
    """

    table: str
    add: Sequence[str] = ()
    patch: Sequence[str] = ()
    drop: Sequence[str] = ()
    create: "Layout | None" = None


@dataclass(frozen=True)
class Layout:
    """Table metadata stored in the manifest.

    For duplicate keys, the latest commit takes precedence. If the table has a ``sequence`` column,
    the highest sequence value takes precedence regardless of commit order. ``unsequenced`` lists
    folders known to lack that column, so reads can skip them when comparing sequence values.
    """

    fields: dict
    key: Sequence[str] = ()
    sequence: str | None = None
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    unsequenced: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        schema: StructType | str,
        key: Sequence[str] = (),
        *,
        sequence: str | None = None,
        copy_of: str | None = None,
    ) -> "Layout":
        """Build a new table layout, optionally a shallow clone of Parquet data at ``copy_of``."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return cls(
            struct.toNullable().jsonValue(), key, sequence, [copy_of] if copy_of else []
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.fields)

    @property
    def stored_schema(self) -> StructType:
        return self.schema.add(_ORIGIN, LongType()).add(DELETED, BooleanType())

    @property
    def paths(self) -> list[str]:
        return [*self.folders, *self.patches]

    def winners(self, stored_df: DataFrame) -> DataFrame:
        """Deduplicate rows in the stored schema, keeping the latest version of each key."""
        origins = ", ".join(f"{_origin(path)}L" for path in self.patches)
        commit_order = F.expr(f"nvl(array_position(array({origins}), {_ORIGIN}), 0)")
        rank = (
            F.struct(column(self.sequence), commit_order)
            if self.sequence
            else commit_order
        )
        return deduplicate_by_key(stored_df, self.key, rank)

    def after(self, change: Change) -> "Layout":
        """Return a new layout with the change applied."""
        dropped = set(change.drop)
        if not dropped.issubset(self.paths):
            raise ConcurrentModificationError(
                f"Table {change.table} was rewritten by another job"
            )
        folders = [path for path in self.folders if path not in dropped]
        patches = [path for path in self.patches if path not in dropped]
        # A new row must take precedence over any earlier tombstone for its key.
        (patches if patches and not dropped else folders).extend(change.add)
        # Compacted patches keep the position of their inputs, before any committed concurrently.
        index = min(
            map(self.patches.index, dropped & set(self.patches)), default=len(patches)
        )
        patches[index:index] = change.patch
        return replace(self, folders=folders, patches=patches)


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    tables: Mapping[str, Layout] = field(default_factory=dict)
    last_batches: Mapping[str, int] = field(default_factory=dict)


class TableStore:
    """A folder of tables that supports atomic multi-table commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._known = _Manifest()
        self.path = self._folder.path

    def layouts(self) -> Mapping[str, Layout]:
        """Return the table layouts by name, as of the latest commit."""
        return self._latest().tables

    def table(self, name: str) -> "Table":
        return Table(self, name)

    def create(self, tables: Mapping[str, Layout]) -> None:
        """Create the given tables if they do not exist."""
        if missing := tables.keys() - self.layouts().keys():
            self.commit(
                *[Change(name, create=tables[name]) for name in sorted(missing)]
            )

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write rows to a new folder that is invisible to readers until committed."""
        path = f"{self.path}/data/{unique_name()}"
        with_origin_df = df.withColumn(_ORIGIN, F.expr(f"{_origin(path)}L"))
        with_origin_df.write.partitionBy(*partition_by).parquet(path)
        return path

    def stage_local(
        self, rows: Iterable[Mapping[str, object]], schema: StructType
    ) -> str:
        """Like :meth:`stage`, but write a few metadata rows on the driver to avoid a Spark job."""
        name = f"data/{unique_name()}.parquet"
        origin = {_ORIGIN: _origin(f"/{name}")}
        file_schema = StructType([*schema, StructField(_ORIGIN, LongType())])
        buffer = pa.BufferOutputStream()
        pq.write_table(
            to_arrow_table(({**row, **origin} for row in rows), file_schema), buffer
        )
        self._folder.publish(name, buffer.getvalue().to_pybytes())
        return f"{self.path}/{name}"

    def commit(self, *changes: Change, batch: Mapping[str, int] | None = None) -> None:
        """Apply changes atomically, along with the stream name and batch ID given in ``batch``."""
        published = False
        while not published:
            current = self._latest()
            tables = dict(current.tables)
            for change in changes:
                if change.create:
                    tables.setdefault(change.table, change.create)
                tables[change.table] = tables[change.table].after(change)
            batches = {**current.last_batches, **(batch or {})}
            published = self._publish(
                replace(current, tables=tables, last_batches=batches)
            )
        for name in {change.table for change in changes}:
            if max(len(tables[name].folders), len(tables[name].patches)) > MAX_FOLDERS:
                # Compaction is best-effort: this commit has succeeded and the next one will retry.
                try:
                    self.table(name).tidy()
                except Exception:
                    log.warning(
                        "Could not merge the folders of table %s", name, exc_info=True
                    )

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Check whether a streaming batch is already committed and must be skipped on replay."""
        return self._latest().last_batches.get(stream, -1) >= batch_id

    def _latest(self) -> _Manifest:
        """Return the latest manifest, using exponential search to avoid listing a long history."""
        manifest = self._known
        version, step = manifest.version, 1
        while step:
            if self._folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > manifest.version:
            content = json.loads(self._folder.read(_manifest_name(version)))
            tables = {
                name: Layout(**layout) for name, layout in content["tables"].items()
            }
            manifest = self._known = _Manifest(version, tables, content["last_batches"])
        return manifest

    def _publish(self, manifest: _Manifest) -> bool:
        """Write the next manifest version. Return False if another writer already published it."""
        next_manifest = replace(manifest, version=manifest.version + 1)
        content = json.dumps(asdict(next_manifest)).encode()
        try:
            self._folder.publish(_manifest_name(next_manifest.version), content)
        except FileExistsError:
            return False
        self._known = next_manifest
        return True


def _origin(staged_path: str) -> int:
    return int(staged_path.rpartition("/data/")[2][:15], 16)


def _manifest_name(version: int) -> str:
    return f"manifests/{version:012d}.json"


@dataclass(frozen=True)
class Table:
    """A handle to a table in a :class:`TableStore`."""

    store: TableStore
    name: str

    @property
    def layout(self) -> Layout:
        layouts = self.store.layouts()
        if self.name not in layouts:
            raise LookupError(
                f"No table {self.name} in {self.store.path}; it has {list(layouts)}"
            )
        return layouts[self.name]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._rows(self.layout)

    def truncate(self) -> None:
        """Truncate the table without deleting its data files."""
        if paths := self.layout.paths:
            self.store.commit(Change(self.name, drop=paths))

    def compact(self) -> None:
        """Rewrite the table as one folder of plain Parquet, which any engine can read."""
        layout = self.layout
        folder = self.store.stage(self._rows(layout))
        self.store.commit(Change(self.name, add=[folder], drop=layout.paths))

    def recent(self, paths: Sequence[str]) -> list[str]:
        """Select folders to compact, skipping leading ones larger than all later ones combined."""
        sizes = [Folder(self.store.spark, path).size() for path in paths]
        while len(sizes) > 2 and sizes[0] > sum(sizes[1:]):
            del sizes[0]
        return list(paths[len(paths) - len(sizes) :])

    def tidy(self) -> None:
        """Run minor compaction on recent folders or patches; :meth:`compact` rewrites them all."""
        layout = self.layout
        compact_patches = len(layout.patches) > len(layout.folders)
        paths = self.recent(layout.patches if compact_patches else layout.folders[1:])
        df = self._scan(paths, layout.stored_schema)
        if compact_patches:
            change = Change(
                self.name, patch=[self.store.stage(layout.winners(df))], drop=paths
            )
        else:
            change = Change(self.name, add=[self.store.stage(df)], drop=paths)
        self.store.commit(change)

    def _rows(self, layout: Layout) -> DataFrame:
        if not layout.patches:
            return self._scan(layout.folders, layout.schema)
        join_keys = list(layout.key)
        df = patches_df = self._scan(layout.patches, layout.stored_schema)
        base_df = self._scan(layout.folders, layout.stored_schema)
        sequenced_paths = [
            path for path in layout.folders if path not in layout.unsequenced
        ]
        if layout.sequence and sequenced_paths:
            sequenced_df = self._scan(sequenced_paths, layout.stored_schema)
            sequenced_df = sequenced_df.filter(column(layout.sequence).isNotNull())
            df = df.unionByName(sequenced_df.join(patches_df, join_keys, "left_semi"))
        if layout.sequence or len(layout.patches) > 1:
            df = layout.winners(df)
        df = df.filter(f"{DELETED} IS NOT TRUE")
        if layout.folders:
            df = base_df.join(patches_df, join_keys, "left_anti").unionByName(df)
        return df.select(*map(quoted, layout.schema.names))

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        df = self.store.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df if paths else df.limit(0)
