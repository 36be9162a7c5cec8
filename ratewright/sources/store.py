"""A versioned store of named results with atomic commits.

Spark's overwrite mode deletes the old result before writing the new one, so a failed job leaves
nothing to read. Here every write goes to a new directory, ``<root>/<name>/v<commit>-<id>``, and a
manifest in ``<root>/_commits`` then lists the current directories. Partially written directories
never appear in a manifest, so they are invisible to readers. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.sources.buckets import BucketSpec, DataFrameTransform
from ratewright.sources.filesystem import FileSystem
from ratewright.sources.workspace import COMPACT_PARQUET_OPTIONS

# Once a table has this many directories, the next append compacts them into one.
MAX_PARTS = 64

_COMMIT_FILE_PATTERN = re.compile(r"([0-9]{6,})\.json")


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store while this one was writing."""


@dataclass
class Version:
    """A snapshot of the store as of one commit. Version 0 is the empty store."""

    spark: SparkSession
    root: str
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)
    buckets: dict[str, BucketSpec] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.folders

    def paths(self, name: str) -> list[str]:
        """Return the paths of all directories that make up a result."""
        if name not in self:
            raise FileNotFoundError(f"{self.root} holds no complete result '{name}'")
        return [f"{self.root}/{folder}" for folder in self.folders[name]]

    def path(self, name: str) -> str:
        """Return the path of a result stored in a single directory."""
        (result_path,) = self.paths(name)
        return result_path

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table as of this version. Later commits do not affect the result."""
        paths = self.paths(name)
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            *paths
        )

    def joined(self, name: str, other: DataFrame, how: str) -> DataFrame:
        """Join a bucketed table to ``other`` on its bucket key. Only ``other`` is shuffled."""
        schema = StructType.fromJson(self.schemas[name])
        return BucketSpec(*self.buckets[name]).join(
            self.paths(name), schema, other, how
        )


class Transaction(Version):
    """The next, uncommitted version of the store. It can read its own writes."""

    def new_path(self, name: str) -> str:
        """Allocate a new directory path that replaces the result ``name``, for any file format."""
        self.folders[name] = [f"{name}/v{self.number:06d}-{uuid.uuid4().hex[:8]}"]
        return self.path(name)

    def replace(
        self,
        name: str,
        df: DataFrame,
        key: str | None = None,
        widen: DataFrameTransform = lambda df: df,
    ) -> DataFrame:
        """Create or replace the Parquet table ``name`` with ``df`` and read it back.

        If ``key`` is given, the table is bucketed by that column for use with ``joined``. ``widen``
        adds derived columns after the bucketing shuffle, so they are not shuffled.
        """
        self.forget(name)
        if key:
            self.buckets[name] = BucketSpec.for_session(self.spark, key)
        return self._write(name, df, widen)

    def append(
        self,
        name: str,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        key: str | None = None,
    ) -> DataFrame:
        """Append ``df`` to the Parquet table ``name`` and read back only the appended rows.

        ``compact_fn`` can reduce the existing rows when the table is compacted. The bucket ``key``
        only takes effect on the table's first write.
        """
        if key and name not in self:
            self.buckets[name] = BucketSpec.for_session(self.spark, key)
        if len(self.folders.get(name, ())) >= MAX_PARTS:
            self._write(name, compact_fn(self.read(name)))
        existing_folders = self.folders.get(name, [])
        appended_df = self._write(name, df)
        self.folders[name] = existing_folders + self.folders[name]
        return appended_df

    def forget(self, name: str) -> None:
        """Drop a result from this version without deleting its files."""
        self.folders.pop(name, None)
        self.schemas.pop(name, None)
        self.buckets.pop(name, None)

    def _write(
        self, name: str, df: DataFrame, widen: DataFrameTransform = lambda df: df
    ) -> DataFrame:
        if name in self.buckets:
            BucketSpec(*self.buckets[name]).write(df, self.new_path(name), widen)
        else:
            widen(df).write.options(**COMPACT_PARQUET_OPTIONS).parquet(
                self.new_path(name)
            )
        self.schemas[name] = widen(df).schema.jsonValue()
        return self.read(name)


class VersionedStore:
    """Versioned results under ``root``. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)

    def latest(self) -> Version:
        """Return the latest committed version."""
        matches = map(
            _COMMIT_FILE_PATTERN.fullmatch,
            self._files.names_in(f"{self.root}/_commits"),
        )
        return self.version(
            max((int(match[1]) for match in matches if match), default=0)
        )

    def version(self, number: int) -> Version:
        """Return the version created by commit ``number``."""
        manifest = (
            json.loads(self._files.read_text(self._record_path(number)))
            if number
            else {}
        )
        return Version(self.spark, self.root, number, **manifest)

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from the latest committed version."""
        return self.latest().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one Parquet table in its own commit and read it back."""
        with self.commit() as txn:
            return txn.replace(name, df)

    @contextmanager
    def commit(self, **notes: object) -> Iterator[Transaction]:
        """Yield a transaction and commit it, with ``notes`` as metadata, if the block succeeds."""
        latest = self.latest()
        txn = Transaction(
            **vars(latest)
            | {"number": latest.number + 1, "notes": latest.notes | notes}
        )
        yield txn
        manifest = {
            attr: vars(txn)[attr] for attr in ("notes", "folders", "schemas", "buckets")
        }
        pending_path = f"{self.root}/_pending-{uuid.uuid4().hex}.json"
        self._files.create_text(pending_path, json.dumps(manifest, indent=1))
        if not self._files.rename_if_free(pending_path, self._record_path(txn.number)):
            raise ConcurrentCommitError(
                f"version {txn.number} of {self.root} already exists"
            )

    def _record_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:06d}.json"
