"""Versioned output tables for job results.

Every write goes to a new directory, ``<table>/version=N``, and is committed once Spark writes its ``_SUCCESS`` marker.
As a result, readers never see partial output, a failed job leaves the previous version current, and a job can read the
table it is overwriting. Nothing is ever deleted; ``superseded`` lists the directories that are safe to remove.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from plumbline.session import new_run_dir, get_shuffle_parallelism
from plumbline.sources.files import Schema, glob_paths, read_files, write_files


@dataclass
class _VersionedTable:
    spark: SparkSession
    path: str
    schema: StructType | None
    format: str = "parquet"
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._complete_versions())

    def _complete_versions(self) -> list[str]:
        return sorted(
            (
                version
                for version, _ in glob_paths(
                    self.spark, self.path, "version=*/_SUCCESS"
                )
            ),
            key=_parse_version,
        )

    def _partitions(self, periods_of: DataFrame | None = None) -> list[tuple[str, ...]]:
        """List committed (version, partition...) tuples, oldest first, optionally pruned to a DataFrame's periods."""
        committed_versions = set(self._complete_versions())
        glob_parts = [f"{name}=*" for name in ("version", *self.partition_by)]
        if committed_versions and self.partition_by and periods_of is not None:
            period_column = self.partition_by[0]
            period_values = ",".join(
                str(row[0])
                for row in periods_of.select(period_column).distinct().collect()
            )
            glob_parts[1] = f"{period_column}={{{period_values}}}"
        partitions = [
            match
            for match in glob_paths(self.spark, self.path, "/".join(glob_parts))
            if match[0] in committed_versions
        ]
        return sorted(partitions, key=lambda match: _parse_version(match[0]))

    def _evenly(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files, while splitting large partitions across tasks."""
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", *self.partition_by)
        return df.repartitionByRange(*self.partition_by, F.hash(*df.columns))

    def _write(self, df: DataFrame) -> None:
        last_version = max(
            (
                _parse_version(version)
                for (version,) in glob_paths(self.spark, self.path, "version=*")
            ),
            default=0,
        )
        write_files(
            df,
            f"{self.path}/version={last_version + 1}",
            self.format,
            self.partition_by,
        )
        self.schema = df.schema

    def _read(self, directories: Iterable[tuple[str, ...]]) -> DataFrame:
        stored_df = self._read_with_version(directories)
        return (
            stored_df.select(*self.schema.names)
            if self.schema
            else stored_df.drop("version")
        )

    def _read_with_version(self, directories: Iterable[tuple[str, ...]]) -> DataFrame:
        if paths := ["/".join((self.path, *directory)) for directory in directories]:
            return read_files(
                self.spark, paths, self.format, self.schema, basePath=self.path
            )
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return (
            self.spark.createDataFrame([], self.schema)
            .limit(0)
            .withColumn("version", lit(0))
        )


class SnapshotTable(_VersionedTable):
    """A table that each run fully overwrites."""

    def replace(self, df: DataFrame) -> Self:
        self._write(df)
        return self

    def read(self) -> DataFrame:
        versions = self._complete_versions()
        if not versions:
            raise FileNotFoundError(f"No complete output in {self.path}")
        return self._read([(versions[-1],)])

    def read_or_make(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the snapshot, first calling ``build_df`` and writing its result if no snapshot exists."""
        return (self if self.exists() else self.replace(build_df())).read()

    def superseded(self) -> list[str]:
        """Return the paths of committed versions that ``read`` no longer uses."""
        return [f"{self.path}/{version}" for version in self._complete_versions()[:-1]]


@dataclass
class PartitionedTable(_VersionedTable):
    """A table partitioned by calendar period. Each run overwrites only the partitions that it has rows for."""

    large: bool = False

    def replace_partitions(self, df: DataFrame) -> Self:
        if self.large:
            self._write(self._evenly(df))
        else:
            # File open overhead dominates for tiny partitions, so distribute them across tasks.
            self._write(
                df.repartition(
                    get_shuffle_parallelism(self.spark), F.hash(*self.partition_by)
                )
            )
        return self

    def upsert(self, df: DataFrame, key: Sequence[str]) -> Self:
        """Insert rows, replacing existing rows with the same key. A key must never move between partitions."""
        unchanged_df = self.read_periods_of(df).join(
            df.select(*key), list(key), "left_anti"
        )
        return self.replace_partitions(unchanged_df.select(*df.columns).union(df))

    def read(self) -> DataFrame:
        return self._read(_latest_partition_versions(self._partitions()))

    def last_written(self) -> DataFrame:
        """Read the partitions from the latest committed write."""
        return self._read((version,) for version in self._complete_versions()[-1:])

    def read_periods_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows for the periods present in ``df``, which must have this table's schema."""
        self.schema = df.schema
        return self._read(_latest_partition_versions(self._partitions(periods_of=df)))

    def superseded(self) -> list[str]:
        """Return the partition paths that ``read`` no longer uses. Others in the same version may still be current."""
        partitions = self._partitions()
        return sorted(
            "/".join((self.path, *partition))
            for partition in set(partitions)
            - set(_latest_partition_versions(partitions))
        )


@dataclass
class AppendOnlyTable(_VersionedTable):
    """An append-only table with one row per key."""

    key: Sequence[str] = ()

    def append_new(self, df: DataFrame) -> Self:
        """Append only rows with new keys, making reruns and replayed batches idempotent.

        Keys must be unique in ``df``. If the table is date-partitioned, only the dates in ``df`` are scanned, so a
        key's date must never change. Otherwise the scan is filtered to the incoming key range to enable data skipping.
        """
        self.schema = df.schema
        stored_df = self._read(self._partitions(periods_of=df))
        if not self.partition_by and self.exists():
            stored_df = stored_df.filter(
                col(self.key[0]).between(
                    *df.agg(F.min(self.key[0]), F.max(self.key[0])).first()
                )
            )
        new_df = df.join(
            stored_df.select(*self.key), list(self.key), "left_anti"
        ).select(*df.columns)
        self._write(self._evenly(new_df))
        return self

    def read(self) -> DataFrame:
        return self._read((version,) for version in self._complete_versions())


@dataclass
class UpsertTable(_VersionedTable):
    """A date-partitioned, merge-on-read table. Only changes are written, and reads return the latest row per key."""

    key: Sequence[str] = ()

    def record(self, changes_df: DataFrame) -> Self:
        """Write new and updated rows. Keys must be unique in ``changes_df``, and a key's date must never change."""
        self._write(self._evenly(changes_df.select(*self.schema.names)))
        return self

    def read(self) -> DataFrame:
        return self._latest(self._read_with_version(self._partitions()))

    def read_keys_of(self, df: DataFrame) -> DataFrame:
        """Read the latest row for each key in ``df``, scanning only the matching date partitions."""
        stored_df = self._read_with_version(self._partitions(periods_of=df))
        return self._latest(
            stored_df.join(df.select(*self.key), list(self.key), "left_semi")
        )

    def _latest(self, stored_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.schema.names), "version").alias("latest")
        return stored_df.groupBy(*self.key).agg(latest_row).select("latest.*")


class Outputs:
    """A job's output tables, each in its own directory under ``root``. Only one job may write to a root at a time.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_run_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def snapshot(
        self, name: str, format: str = "parquet", schema: Schema | None = None
    ) -> SnapshotTable:
        return SnapshotTable(
            self.spark, self.path(name), _to_struct_type(schema), format
        )

    def history(
        self,
        name: str,
        *partition_by: str,
        large: bool = False,
        format: str = "parquet",
        schema: Schema | None = None,
    ) -> PartitionedTable:
        """Return a partitioned table. Set ``large`` if partitions grow with the data, to split them across tasks."""
        return PartitionedTable(
            self.spark,
            self.path(name),
            _to_struct_type(schema),
            format,
            partition_by,
            large,
        )

    def journal(
        self,
        name: str,
        key: Sequence[str],
        date_column: str | None = None,
        schema: Schema | None = None,
    ) -> AppendOnlyTable:
        partition_by = [date_column] if date_column else []
        return AppendOnlyTable(
            self.spark,
            self.path(name),
            _to_struct_type(schema),
            partition_by=partition_by,
            key=key,
        )

    def ledger(
        self, name: str, key: Sequence[str], date_column: str, schema: Schema
    ) -> UpsertTable:
        return UpsertTable(
            self.spark,
            self.path(name),
            _to_struct_type(schema),
            partition_by=[date_column],
            key=key,
        )

    def within(self, subdir: str) -> "Outputs":
        return Outputs(self.spark, self.path(subdir))


def _latest_partition_versions(
    partitions_oldest_first: Sequence[tuple[str, ...]],
) -> Iterable[tuple[str, ...]]:
    return {partition[1:]: partition for partition in partitions_oldest_first}.values()


def _parse_version(version_folder: str) -> int:
    return int(version_folder.removeprefix("version="))


def _to_struct_type(schema: Schema | None) -> StructType | None:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
