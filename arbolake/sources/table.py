"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet directory that it is reading, and a failed overwrite destroys the
old data. Each write therefore goes to a new directory under `data/` and is then committed by a
manifest under `versions/` that lists the table's directories. Nothing is modified or deleted in
place. Concurrency is optimistic: if two writers start from the same version, the later commit fails.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from arbolake.functions.periods import RETENTION, utc_now
from arbolake.session import default_setting
from arbolake.sources.files import Folder
from arbolake.sources.partitions import Partition, Partitioning

BUCKETS_SETTING = "spark.arbolake.buckets"

_DEFAULT_BUCKETS = 8
# Use concurrent writers for a task's few output partitions. Otherwise Spark would sort the rows by
# partition, at ten times their on-disk size, and spill. Small pages limit memory per open file.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32
_PAGE_BYTES = 256 << 10
_SMALL_FILE_ROWS = 10_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """Metadata for a committed table version.

    Attributes:
        number: The sequential version number. 0 means that the table does not exist.
        committed_at: The commit timestamp in ISO format.
        folders: The data directories, relative to the table root.
        adopted_path: External Parquet data that the table was created from and still references.
        replaced_in_adopted: The partitions of the external data that have since been rewritten.
        last_delivery: The label of the last committed micro-batch.
        oldest_kept: The oldest retained version number.
        highest: The high-water mark of the table's sequence column.
        n_buckets: The number of buckets, fixed by the first commit.
    """

    number: int = 0
    committed_at: str = ""
    folders: Sequence[str] = ()
    adopted_path: str | None = None
    replaced_in_adopted: Sequence[Partition] = ()
    last_delivery: str | None = None
    oldest_kept: int = 1
    highest: int | None = None
    n_buckets: int | None = None

    @property
    def time(self) -> datetime:
        return datetime.fromisoformat(self.committed_at)

    def holds(self, delivery: str | None) -> bool:
        """Return whether `delivery` is the label of the last committed micro-batch."""
        return delivery is not None and delivery == self.last_delivery


@dataclass
class Table:
    """A table with a fixed schema. Writes resolve columns by name and ignore extra columns.

    Attributes:
        root: The table's root directory.
        schema: The schema as a DDL string.
        partition_by: The partition columns.
        derived: SQL expressions for generated columns, which are computed on every write.
        optional: The columns that default to null when missing from the input.
        bucket_by: A SQL expression hashed to bucket each partition. Reads omit the bucket column.
        numbered_by: A sequence column whose high-water mark is recorded in each version.
    """

    spark: SparkSession
    root: str
    schema: str
    partition_by: Sequence[str] = ()
    derived: dict[str, str] = field(default_factory=dict)
    optional: Sequence[str] = ()
    bucket_by: str | None = None
    numbered_by: str | None = None
    _pin: Version | None = field(default=None, repr=False)

    @cached_property
    def types(self) -> dict[str, str]:
        """The data type of each stored column."""
        types = {
            c.name: c.dataType.simpleString() for c in StructType.fromDDL(self.schema)
        }
        return types | dict.fromkeys(self._bucket_column, "int")

    @cached_property
    def partitions(self) -> Partitioning:
        """The table's partition layout, including the bucket column if any."""
        string_columns = [
            name for name in self.partition_by if self.types[name] == "string"
        ]
        return Partitioning(
            (*self.partition_by, *self._bucket_column), tuple(string_columns)
        )

    # Reading

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._has_version(1)

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions.

        A missing table reads as empty. Later writes do not affect the result.
        """
        partition_filter = (
            None if partitions is None else self.partitions.among(partitions)
        )
        return self._rows(self.current(), partition_filter)

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read the buckets that the rows of `df` hash to, across all partitions."""
        head = self.current()
        if not (self.bucket_by and head.folders):
            return self._rows(head)
        buckets = df.agg(collect_set(expr(self._computed["bucket"]))).first()[0]
        return self._rows(head, col("bucket").isin(buckets))

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the latest version committed at or before `timestamp` (time travel)."""
        versions = [version for version in self.history() if version.time <= timestamp]
        if not versions:
            raise LookupError(f"{self.root} keeps no version as old as {timestamp}")
        return self._rows(versions[-1])

    # Preparing rows

    def typed_columns(self, expressions: dict[str, str]) -> list[str]:
        """Build a select list cast to the table schema, using `expressions` as column overrides.

        The bucket column is included only if it appears in `expressions`.
        """
        columns = (
            n for n in self.types if n in expressions or n not in self._bucket_column
        )
        return [
            f"CAST({expressions.get(n, n)} AS {self.types[n]}) AS {n}" for n in columns
        ]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the partitions that `df` maps to. It must contain the `partition_by` columns."""
        return self.partitions.of(df.withColumns(self._bucket))

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Add the table's generated columns to `df`."""
        for name, expression in self.derived.items():
            df = df.withColumn(name, expr(expression))
        return df

    def numbered(
        self, df: DataFrame, column: str, offset: Column | None = None
    ) -> DataFrame:
        """Fill missing values in a sequence column with IDs greater than any stored ID.

        IDs increase in row order, may have gaps, and are stable only once written. If given,
        `offset` replaces the row order and must be unique and non-negative.
        """
        head = self.current()
        max_id = (
            head.highest if column == self.numbered_by else self._highest(head, column)
        )
        new_id = (
            (monotonically_increasing_id() if offset is None else offset)
            + (max_id or 0)
            + 1
        )
        existing_id = col(column) if column in df.columns else lit(None)
        return df.withColumn(column, coalesce(existing_id, new_id))

    # Writing

    def create_if_absent(self, at: datetime | None = None) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(Version(), at)

    def adopt(self, path: str, at: datetime | None = None) -> None:
        """Create the table by referencing existing Parquet data, without copying or modifying it."""
        version = Version(adopted_path=path)
        self.commit(
            replace(version, highest=self._highest(version, self.numbered_by)), at
        )

    def create_from(self, source_df: DataFrame, at: datetime | None = None) -> None:
        """Create the table by copying already stored data and assigning sequence IDs.

        Only small inputs are shuffled. Larger ones are coalesced to avoid writing small files.
        """
        missing = [
            name
            for name in (*self.optional, self.numbered_by)
            if name not in source_df.columns
        ]
        df = source_df.selectExpr(
            *self.typed_columns(self.derived | dict.fromkeys(missing, "NULL"))
        )
        partitions = self.partitions_of(df) if self.bucket_by else []
        n_tasks = (
            df.count() // (_SMALL_FILE_ROWS * len(partitions)) if partitions else 0
        )
        df = df.withColumn("_place", monotonically_increasing_id())
        batches = self._turns(df.coalesce(n_tasks), partitions) if n_tasks else [df]
        new_folders = []
        for i, batch_df in enumerate(batches):
            if self.numbered_by:
                # Interleave IDs so they stay unique even if Spark splits the input differently per batch.
                batch_df = self.numbered(
                    batch_df, self.numbered_by, col("_place") * len(batches) + i
                )
            new_folders += self._write(batch_df, gather=not n_tasks)
        self.commit(self._extended(Version(), new_folders), at)

    def append(
        self, df: DataFrame, at: datetime | None = None, delivery: str | None = None
    ) -> DataFrame:
        """Append any rows in `df` and return them as stored. A retry of the last `delivery` is a no-op."""
        head = self.current()
        new_folders = [] if head.holds(delivery) else self._write(df)
        written_df = self._rows(Version(folders=new_folders))
        # An unpartitioned write creates a directory even when the input is empty.
        if new_folders and (self.partition_by or not written_df.isEmpty()):
            self.commit(self._extended(head, new_folders), at, delivery)
        return written_df

    def overwrite(
        self, df: DataFrame, at: datetime | None = None, delivery: str | None = None
    ) -> DataFrame:
        """Overwrite the table and return its contents. A retry of the last `delivery` is a no-op."""
        head = self.current()
        if not head.holds(delivery):
            base_version = replace(
                head, folders=(), adopted_path=None, replaced_in_adopted=()
            )
            self.commit(self._extended(base_version, self._write(df)), at, delivery)
        return self.read()

    def replace_partitions(
        self,
        partitions: Sequence[Partition],
        df: DataFrame,
        at: datetime | None = None,
        delivery: str | None = None,
        kept: DataFrame | None = None,
    ) -> list[Partition]:
        """Atomically truncate `partitions` and append `df`, whose rows may belong to any partition.

        Other partitions keep their files. A partition given without a bucket covers all of its
        buckets. Returns the affected partitions, without their bucket values.

        Args:
            kept: The rows of `read(partitions)` to retain, with the same columns as `df`. They are
                rewritten without a shuffle, unless one is needed to compact small files.
        """
        head = self.current()
        depth = len(self.partition_by)
        if self.bucket_by and partitions and len(partitions[0]) == depth:
            partitions = [
                (*partition, bucket)
                for partition in partitions
                for bucket in range(self._n_buckets)
            ]
        partitions = set(partitions)
        if kept is not None and self._has_large_files(head, partitions):
            new_folders = self._write(kept, gather=False) + self._write(df)
        elif kept is not None and self._has_large_adopted(head, partitions):
            new_folders = self._write(df)
            for batch_df in self._turns(kept, sorted(partitions)):
                new_folders += self._write(batch_df, gather=False)
        else:
            new_folders = self._write(df if kept is None else kept.unionByName(df))
        if not partitions and not new_folders:
            return []
        retained_folders = [
            name
            for name in head.folders
            if self.partitions.of_folder(name) not in partitions
        ]
        replaced = (
            {*map(tuple, head.replaced_in_adopted), *partitions}
            if head.adopted_path
            else ()
        )
        base_version = replace(
            head, folders=retained_folders, replaced_in_adopted=sorted(replaced)
        )
        self.commit(self._extended(base_version, new_folders), at, delivery)
        affected = [*partitions, *map(self.partitions.of_folder, new_folders)]
        return sorted({partition[:depth] for partition in affected})

    def commit(
        self, pending: Version, at: datetime | None, delivery: str | None = None
    ) -> None:
        """Commit `pending` as the successor of the version that it was derived from."""
        version = replace(
            pending,
            number=pending.number + 1,
            committed_at=(at or utc_now()).isoformat(),
            last_delivery=delivery or pending.last_delivery,
            n_buckets=self._n_buckets if self.bucket_by else None,
        )
        self._folder.publish(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        if self._pin:
            self._pin = version
        logger.info("committed version %d of %s", version.number, self.root)

    # Versions and retention

    def current(self) -> Version:
        """Return the latest committed version, using binary search since streams create many."""
        if self._pin:
            return self._pin
        upper = 1
        while self._has_version(upper):
            upper *= 2
        upper = bisect_left(
            range(upper), True, upper // 2 + 1, key=lambda n: not self._has_version(n)
        )
        return self._version(upper - 1) if upper > 1 else Version()

    def pinned(self) -> "Table":
        """Return the table pinned to its current version, for repeatable reads before a write.

        Reads ignore later commits by other writers, and a write fails if there have been any.
        """
        return replace(self, _pin=self.current())

    def history(self) -> list[Version]:
        """Return the retained versions, oldest first."""
        head = self.current()
        return [
            self._version(number) for number in range(head.oldest_kept, head.number + 1)
        ]

    def expire(self, now: datetime, retention: timedelta = RETENTION) -> None:
        """Expire the versions that were superseded more than `retention` ago."""
        head = self.current()
        retained = range(head.oldest_kept, head.number + 1)
        n_old = bisect_left(
            retained, now - retention, key=lambda number: self._version(number).time
        )
        if n_old > 1:
            self.commit(replace(head, oldest_kept=retained[n_old - 1]), now)

    def reclaimable(self) -> list[str]:
        """List unreferenced data directories, left by expired versions or uncommitted writes."""
        referenced = {
            folder for version in self.history() for folder in version.folders
        }
        return [
            f"{self.root}/{name}"
            for name in self._written("write=*")
            if name not in referenced
        ]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.root)

    @cached_property
    def _n_buckets(self) -> int:
        return self.current().n_buckets or int(
            self.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS))
        )

    @property
    def _bucket_column(self) -> list[str]:
        return ["bucket"] if self.bucket_by else []

    @property
    def _bucket(self) -> dict[str, Column]:
        return {name: expr(self._computed[name]) for name in self._bucket_column}

    @property
    def _computed(self) -> dict[str, str]:
        if not self.bucket_by:
            return self.derived
        return self.derived | {
            "bucket": f"pmod(hash({self.bucket_by}), {self._n_buckets})"
        }

    def _highest(self, version: Version, column: str | None) -> int | None:
        if not (column and (version.folders or version.adopted_path)):
            return None
        return self._rows(version).agg(F.max(column)).first()[0]

    def _extended(self, version: Version, new_folders: list[str]) -> Version:
        max_ids = {
            version.highest,
            self._highest(Version(folders=new_folders), self.numbered_by),
        }
        max_id = max(max_ids - {None}, default=None)
        return replace(
            version, folders=[*version.folders, *new_folders], highest=max_id
        )

    def _has_version(self, number: int) -> bool:
        return self._folder.has(_version_file_path(number))

    def _version(self, number: int) -> Version:
        return Version(**json.loads(self._folder.read(_version_file_path(number))))

    def _written(self, write_dir: str) -> list[str]:
        partition_globs = [f"{name}=*" for name in self.partitions.columns]
        return self._folder.find("/".join(["data", write_dir, *partition_globs]))

    def _has_large_files(self, version: Version, partitions: set[Partition]) -> bool:
        """Return whether the partitions use no external data and their files need no compaction."""
        if version.adopted_path and partitions - set(
            map(tuple, version.replaced_in_adopted)
        ):
            return False
        folders = [
            name
            for name in version.folders
            if self.partitions.of_folder(name) in partitions
        ]
        df = self._rows(Version(folders=folders))
        return bool(folders) and df.count() > _SMALL_FILE_ROWS * len(df.inputFiles())

    def _has_large_adopted(self, version: Version, partitions: set[Partition]) -> bool:
        """Return whether the mean external row count per partition exceeds the small-file threshold."""
        if not (version.adopted_path and partitions):
            return False
        df = self._rows(
            replace(version, folders=()), self.partitions.among(sorted(partitions))
        )
        return df.count() > _SMALL_FILE_ROWS * len(partitions)

    def _turns(self, df: DataFrame, partitions: list[Partition]) -> list[DataFrame]:
        """Split stored rows by partition into batches that can be written without a shuffle or sort.

        Each batch rescans the input and covers at most one partition per concurrent file writer.
        """
        bucketed_df = self.with_derived(df).withColumns(self._bucket)
        groups = (
            partitions[i : i + _OPEN_FILES]
            for i in range(0, len(partitions), _OPEN_FILES)
        )
        return [bucketed_df.where(self.partitions.among(group)) for group in groups]

    def _write(self, df: DataFrame, gather: bool = True) -> list[str]:
        write_dir = f"write=w{uuid4().hex}"
        null_defaults = {
            name: "NULL" for name in self.optional if name not in df.columns
        }
        df = df.selectExpr(
            *self.typed_columns(
                self._computed | self.partitions.encoders() | null_defaults
            )
        )
        path = f"{self.root}/data/{write_dir}"
        columns = self.partitions.columns
        if self.bucket_by:
            # Rebalancing yields few files per partition while still splitting skewed ones across tasks.
            df = df.hint("rebalance", *columns) if gather else df
            writer = df.write.option("parquet.page.size", _PAGE_BYTES).partitionBy(
                *columns
            )
            with default_setting(
                df.sparkSession, _OPEN_FILES_SETTING, str(_OPEN_FILES)
            ):
                writer.parquet(path)
        else:
            df.write.partitionBy(*columns).parquet(path)
        return self._written(write_dir)

    def _rows(self, version: Version, predicate: Column | None = None) -> DataFrame:
        dfs = []
        if version.folders:
            schema_ddl = ", ".join(
                f"{name} {data_type}" for name, data_type in self.types.items()
            )
            reader = self.spark.read.schema(schema_ddl).option(
                "basePath", f"{self.root}/data"
            )
            managed_df = reader.parquet(
                *[f"{self.root}/{folder}" for folder in version.folders]
            )
            columns = self.typed_columns(self.partitions.decoders())
            dfs.append(managed_df.selectExpr(*columns, *self._bucket_column))
        if version.adopted_path:
            external_df = self.spark.read.schema(self.schema).parquet(
                version.adopted_path
            )
            computed = {name: expr(sql) for name, sql in self._computed.items()}
            is_replaced = self.partitions.among(version.replaced_in_adopted)
            dfs.append(external_df.withColumns(computed).where(~is_replaced))
        if not dfs:
            # The filter tells the optimizer that the relation is empty, so it can eliminate joins to it.
            return self.spark.createDataFrame([], self.schema).where("false")
        df = dfs[0] if len(dfs) == 1 else dfs[0].unionByName(dfs[1])
        return (df if predicate is None else df.where(predicate)).drop(
            *self._bucket_column
        )


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"
