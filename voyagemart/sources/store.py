"""Versioned Parquet tables with atomic multi-table commits.

A run writes only new folders under ``<root>/runs/<run id>/``. It commits by creating the manifest
``<root>/versions/<number>.json``, which lists the folders of every table. Readers open the highest
version, so they never see a partial load or the unreferenced output of a failed run.
A store supports one writer at a time; a concurrent writer fails when its version already exists.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from voyagemart.functions.sql import exprs
from voyagemart.runtime.files import HadoopFileSystem
from voyagemart.schema import DIMENSIONS, QUARANTINE, STORED_FACT, Table


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: columns, folders relative to the store root, row count and maximum key (at least 0)."""

    columns: Mapping[str, str]
    folders: Sequence[str] = ()
    rows: int = 0
    last_id: int = 0


@dataclass
class Manifest:
    """Metadata for one version of the store.

    ``batches`` holds the last committed batch id per feed, which makes redelivery idempotent.
    ``notes`` holds diagnostics from the run that created the version.
    """

    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1, default=str)

    @staticmethod
    def from_json(text: str) -> Manifest:
        content = json.loads(text)
        tables = {
            name: StoredTable(**metadata)
            for name, metadata in content.pop("tables").items()
        }
        return Manifest(tables=tables, **content)


class TableStore:
    """The versioned tables under ``root``. ``declared`` tables read as empty until they are written."""

    def __init__(self, spark: SparkSession, root: str, declared: Sequence[Table] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.declared = {table.name: table for table in declared}
        self.files = HadoopFileSystem(spark, self.root)
        self._seen = 0

    def current(self) -> Snapshot:
        """Return the latest published version, or the empty version 0. Only the first lookup lists all versions."""
        latest_path = None
        for version in count(self._seen):
            if not self.files.exists(path := f"{self.root}/{_manifest_path(version)}"):
                break
            latest_path = path
        manifest = (
            self._read_manifest(latest_path)
            or self._last_manifest("versions")
            or Manifest()
        )
        self._seen = manifest.version
        return Snapshot(self, manifest)

    def begin(self, empty: bool = False) -> PendingVersion:
        """Start the next version from the current tables, or with no tables if ``empty`` is set."""
        base = self.current().manifest
        return PendingVersion(
            self, Manifest(base.version + 1, {} if empty else base.tables, base.batches)
        )

    def resume(self, run_id: str) -> PendingVersion | None:
        """Resume an unfinished run from its last savepoint, or return ``None`` if it has none."""
        manifest = self._last_manifest(f"runs/{run_id}/saved")
        if manifest is None:
            return None
        pending = PendingVersion(self, manifest)
        # If this run also fails, it can be resumed from the same savepoint under its own id.
        pending.save_point()
        return pending

    def annotate(self, notes: Mapping[str, object]) -> None:
        """Publish a new version with the same tables and additional notes."""
        base = self.current().manifest
        PendingVersion(
            self,
            Manifest(
                base.version + 1, base.tables, base.batches, {**base.notes, **notes}
            ),
        ).publish()

    def _last_manifest(self, folder: str) -> Manifest | None:
        return self._read_manifest(
            self.files.last_match(f"{self.root}/{folder}/*.json")
        )

    def _read_manifest(self, path: str | None) -> Manifest | None:
        return Manifest.from_json(self.files.read_text(path)) if path else None


def open_mart(spark: SparkSession, root: str) -> TableStore:
    """Open the store under ``root`` that holds the star schema and its quarantine table."""
    return TableStore(spark, root, (*DIMENSIONS, STORED_FACT, QUARANTINE))


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one version, keyed by name and isolated from later loads."""

    def __init__(self, store: TableStore, manifest: Manifest):
        self.store = store
        self.spark = store.spark
        self.manifest = manifest

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(
            self.store.declared.get(name)
            or Table(name, self.manifest.tables[name].columns)
        )

    def __iter__(self) -> Iterator[str]:
        return iter({**self.store.declared, **self.manifest.tables})

    def __len__(self) -> int:
        return len({*self.store.declared, *self.manifest.tables})

    @property
    def version(self) -> int:
        return self.manifest.version

    @property
    def notes(self) -> dict[str, object]:
        return self.manifest.notes

    def read(self, table: Table) -> DataFrame:
        """Read the table with the given schema, returning an empty DataFrame if it was never written."""
        paths = self.paths(table)
        return (
            self.spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else table.empty(self.spark)
        )

    def paths(self, table: Table) -> list[str]:
        return [f"{self.store.root}/{folder}" for folder in self.stored(table).folders]

    def stored(self, table: Table) -> StoredTable:
        """Return the table's metadata from the manifest without reading its data."""
        return self.manifest.tables.get(table.name, StoredTable(table.columns))

    def row_counts(self) -> dict[str, int]:
        return {
            **dict.fromkeys(self, 0),
            **{name: metadata.rows for name, metadata in self.manifest.tables.items()},
        }

    def stored_bytes(self, table: Table) -> int:
        return sum(map(self.store.files.size, self.paths(table)))

    def has_batch(self, feed: str, batch_id: int) -> bool:
        """Return whether this version includes the feed's batch. Batch ids must increase monotonically."""
        return batch_id <= self.manifest.batches.get(feed, -1)

    def create_views(self, prefix: str = "") -> None:
        """Register every table as a temporary view named ``<prefix><name>``."""
        for name, df in self.items():
            df.createOrReplaceTempView(prefix + name)


class PendingVersion(Snapshot):
    """An uncommitted version. It reads its own writes, which may come from multiple threads."""

    def __init__(self, store: TableStore, manifest: Manifest):
        super().__init__(store, manifest)
        self.run_id = uuid4().hex
        self._save_points = 0
        self._lock = threading.Lock()

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current contents."""
        self.manifest.tables[table.name] = self._write(table, df)

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` without rewriting existing data, and return the number of rows added."""
        added = self._write(table, df)
        with self._lock:
            existing = self.stored(table)
            if added.rows or not existing.folders:
                self.manifest.tables[table.name] = StoredTable(
                    {**existing.columns, **table.columns},
                    [*existing.folders, *added.folders],
                    existing.rows + added.rows,
                    max(existing.last_id, added.last_id),
                )
        return added.rows

    def rewrite_after(self, table: Table, num_retained: int, df: DataFrame) -> None:
        """Compact all folders after the first ``num_retained`` into one. ``df`` must contain exactly their rows."""
        existing = self.stored(table)
        folders = [*existing.folders[:num_retained], *self._write(table, df).folders]
        self.manifest.tables[table.name] = replace(existing, folders=folders)

    def mark_batch(self, feed: str, batch_id: int) -> None:
        """Record that this version includes a batch, for ``has_batch``."""
        self.manifest.batches[feed] = batch_id

    def save_point(self) -> None:
        """Write a savepoint for ``TableStore.resume``. It is not visible to readers."""
        self._save_points += 1
        self._record(f"runs/{self.run_id}/saved/{self._save_points:04d}.json")

    def record_failure(self, error: str) -> None:
        """Write the error and the uncommitted manifest to ``<root>/failures/``."""
        self.notes["error"] = error
        self._record(f"failures/{self.run_id}.json")

    def publish(self) -> None:
        """Commit this version, making it visible to readers."""
        self._record(_manifest_path(self.version))

    def _record(self, path: str) -> None:
        self.store.files.create_text(
            f"{self.store.root}/{path}", self.manifest.to_json()
        )

    def _write(self, table: Table, df: DataFrame) -> StoredTable:
        """Write ``df`` to a new folder, observing its row count and maximum key to avoid a second scan."""
        folder = f"runs/{self.run_id}/{table.name}-{uuid4().hex[:12]}"
        observation = Observation()
        metrics = exprs(
            "count(*) AS rows", f"greatest(max({table.key or 0}), 0) AS last_id"
        )
        table.conform(df).observe(observation, *metrics).write.parquet(
            f"{self.store.root}/{folder}"
        )
        return StoredTable(table.columns, [folder], **observation.get)


def _manifest_path(version: int) -> str:
    return f"versions/{version:010d}.json"
