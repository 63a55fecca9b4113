"""Copy-on-write upserts over immutable Parquet files, with atomic commits."""

import json
import re
import zlib
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    lit,
    nullif,
    xxhash64,
)
from pyspark.sql.types import StructType

from fareloom import folders
from fareloom.operators.repeats import find_duplicate_candidates
from fareloom.operators.sizes import broadcast_if_small, is_broadcastable
from fareloom.session import settings_applied
from fareloom.sinks.files import rebalance_for_write, configure_listing_parallelism
from fareloom.sources.tables import create_dataframe

PARTITION = "key_range"
NULL_PARTITION = "none"
# An upsert also compacts a partition's small files once there are at least SMALL_FILES of them.
SMALL_FILE_BYTES, SMALL_FILES = 16 * 2**20, 16
# Concurrent writers let a task with only a few output partitions skip sorting its rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class DuplicateKeyError(ValueError):
    """Raised when the merge source contains duplicate keys, which makes the upsert ambiguous."""


class _Snapshot(NamedTuple):
    """A version of the table. ``files`` maps ``write_id/key_range=value/file`` to the file size in bytes."""

    number: int
    schema: StructType | None
    files: dict[str, int]


def _parse_partition_value(file: str) -> str:
    return unquote(file.split("/")[1].removeprefix(f"{PARTITION}="))


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table with one row per key, using null-safe key equality.

    Each change writes new data files and then commits a small manifest listing the table's files. Readers never write
    and always see a consistent snapshot. Concurrency control is optimistic: if two writers start from the same
    version, the second to commit fails with `FileExistsError`.

    ``partition`` is an expression that must give the same value for equal keys, such as the month of a timestamp. An
    upsert scans only the partitions of its keys and rewrites only the files that contain a match.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    partition: Column

    def schema(self) -> StructType | None:
        """Return the table schema, or None before the initial load."""
        return self._latest().schema

    def exists(self) -> bool:
        """Return whether the initial load has been committed."""
        return self.schema() is not None

    def partitions(self) -> list[str]:
        """Return the partition values as strings, with `NULL_PARTITION` for null or empty values."""
        return sorted(set(map(_parse_partition_value, self._latest().files)))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``partitions``. Columns added later are null in older rows."""
        snapshot = self._latest()
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table has been loaded at {self.path}")
        selected_files = [
            file
            for file in snapshot.files
            if partitions is None or _parse_partition_value(file) in partitions
        ]
        return self._rows(selected_files, snapshot.schema)

    def location(self) -> str:
        """Return a glob that matches exactly the latest snapshot's files, for catalogs and external readers."""
        active_files, patterns = self._latest().files, []
        for write_id in sorted({file.split("/")[0] for file in active_files}):
            written_files = self._files_of(write_id)
            if written_files.keys() <= active_files.keys():
                patterns.append(f"{write_id}/*/*.parquet")
            else:
                patterns += [
                    re.sub("[,}]", r"\\\g<0>", file)
                    for file in written_files
                    if file in active_files
                ]
        return (
            f"{self.path}/files/{{{','.join(patterns)}}}"
            if patterns
            else f"{self.path}/files/none"
        )

    def unused_files(self) -> list[str]:
        """List superseded and uncommitted files. They are safe to delete once no reader or writer is active."""
        return [
            f"{self.path}/files/{file}"
            for file in sorted(self._files_of("*").keys() - self._latest().files)
        ]

    def append(self, rows: DataFrame, grouped: bool = False) -> None:
        """Append rows whose keys are known to be new and unique, adding any new columns. No existing data is read.

        Set ``grouped`` to skip the shuffle when the rows are already clustered by partition.
        """
        snapshot = self._latest()
        schema = self._widened(snapshot, rows)
        self._commit(
            snapshot, schema, snapshot.files | self._write(rows, schema, grouped)
        )

    def upsert(
        self, rows: DataFrame, check_keys: bool = True, grouped: bool = False
    ) -> None:
        """Replace existing rows that match ``rows`` by key, insert the rest and add any new columns to the schema.

        Disable ``check_keys`` only when keys are unique by construction, such as after an aggregation.
        Set ``grouped`` to skip the shuffle when the rows are already clustered by partition.
        """
        snapshot = self._latest()
        schema = self._widened(snapshot, rows)
        added_files = self._write(rows, schema, grouped)
        staged_df = self._rows(added_files, schema)
        if check_keys:
            self._refuse_repeated_keys(find_duplicate_candidates(staged_df, self.keys))
        # Keys can only match in partitions present on both sides, so skip the lookup for rows in new partitions.
        shared_partitions = set(map(_parse_partition_value, added_files)) & set(
            map(_parse_partition_value, snapshot.files)
        )
        candidate_files = {
            file: size
            for file, size in snapshot.files.items()
            if _parse_partition_value(file) in shared_partitions
        }
        keys_df = self._rows(
            [
                file
                for file in added_files
                if _parse_partition_value(file) in shared_partitions
            ],
            schema,
        ).select(*self.keys)
        if candidate_files and not is_broadcastable(staged_df):
            # Pin the partition count: hash rows are so narrow that AQE would coalesce them and sort more rows per task.
            repartitioned_df = keys_df.repartition(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                xxhash64(*self.keys),
            )
            # Most keys in a large load are new. The matched ones can usually be broadcast to avoid shuffling the table.
            keys_df = matched_df = folders.materialize(
                self._look_up(repartitioned_df, candidate_files, schema), "known_keys"
            )
        else:
            matched_df = self._look_up(
                broadcast_if_small(keys_df), candidate_files, schema
            )
        incoming_df = broadcast_if_small(keys_df.alias("incoming"))
        files_to_rewrite = self._files_with(
            matched_df, candidate_files
        ) | self._small_files(candidate_files)
        large_files = (
            {
                file
                for file in files_to_rewrite
                if candidate_files[file] >= SMALL_FILE_BYTES
            }
            if is_broadcastable(keys_df)
            else set()
        )
        for files in filter(None, (large_files, files_to_rewrite - large_files)):
            unchanged_df = (
                self._rows(files, schema)
                .alias("stored")
                .join(incoming_df, self._same_key(), "left_anti")
            )
            added_files |= self._write(
                unchanged_df, schema, grouped=files is large_files
            )
        self._commit(
            snapshot,
            schema,
            {
                file: snapshot.files[file]
                for file in snapshot.files.keys() - files_to_rewrite
            }
            | added_files,
        )

    def accumulate(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add a batch's per-key totals to the running totals, ignoring nulls.

        Each row stores the id of the batch that last updated it in ``last_batch``, which makes replays idempotent.
        """
        totals_df = increments_df.withColumn("last_batch", lit(batch_id).cast("bigint"))
        if self.exists():
            affected_partitions = [
                row[0]
                for row in self._with_partition(increments_df)
                .select(PARTITION)
                .distinct()
                .collect()
            ]
            sum_exprs = [
                f"coalesce(stored.{name} + incoming.{name}, stored.{name}, incoming.{name}) AS {name}"
                for name in increments_df.columns
                if name not in self.keys
            ]
            totals_df = (
                totals_df.alias("incoming")
                .join(
                    self.read(affected_partitions).alias("stored"),
                    self._same_key(),
                    "left",
                )
                .where(
                    "stored.last_batch IS NULL OR stored.last_batch < incoming.last_batch"
                )
                .selectExpr(
                    *[f"incoming.{key}" for key in self.keys],
                    *sum_exprs,
                    "incoming.last_batch",
                )
            )
        self.upsert(totals_df, check_keys=False)

    def _latest(self) -> _Snapshot:
        manifest_names = folders.glob_names(self.spark, f"{self.path}/versions/*.json")
        if not manifest_names:
            return _Snapshot(0, None, {})
        manifest = json.loads(
            folders.read_text_file(
                self.spark, f"{self.path}/versions/{max(manifest_names)}"
            )
        )
        return _Snapshot(
            int(max(manifest_names).removesuffix(".json")),
            StructType.fromJson(manifest["schema"]),
            manifest["files"],
        )

    def _commit(
        self, base_snapshot: _Snapshot, schema: StructType, files: dict[str, int]
    ) -> None:
        if (schema, files) != (base_snapshot.schema, base_snapshot.files):
            manifest = json.dumps(
                {"schema": schema.jsonValue(), "files": files}, sort_keys=True
            )
            folders.write_note(
                self.spark,
                f"{self.path}/versions/{base_snapshot.number + 1:012d}.json",
                manifest,
            )

    def _widened(self, snapshot: _Snapshot, rows: DataFrame) -> StructType:
        base_schema = snapshot.schema or StructType()
        return StructType(
            [
                *base_schema,
                *(
                    field
                    for field in rows.schema.toNullable()
                    if field.name not in base_schema.names
                ),
            ]
        )

    def _write(
        self, rows: DataFrame, schema: StructType, grouped: bool = False
    ) -> dict[str, int]:
        write_id = uuid4().hex[:16]
        with_partition_df = self._with_partition(rows.to(schema))
        output_df = (
            with_partition_df
            if grouped
            else rebalance_for_write(with_partition_df, [PARTITION])
        )
        with settings_applied(
            rows.sparkSession, _CONCURRENT_WRITER_SETTINGS if grouped else {}
        ):
            output_df.write.parquet(
                f"{self.path}/files/{write_id}", partitionBy=PARTITION
            )
        return self._files_of(write_id)

    def _files_of(self, write_id: str) -> dict[str, int]:
        file_sizes = folders.glob_file_sizes(
            self.spark, f"{self.path}/files/{write_id}/{PARTITION}=*/*.parquet"
        )
        return {
            "/".join(path.split("/")[-3:]): size for path, size in file_sizes.items()
        }

    def _rows(self, files: Collection[str], schema: StructType) -> DataFrame:
        configure_listing_parallelism(self.spark)
        paths = [f"{self.path}/files/{file}" for file in sorted(files)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_dataframe(self.spark, [], schema)
        )

    def _look_up(
        self, keys_df: DataFrame, files: Collection[str], schema: StructType
    ) -> DataFrame:
        """Return the keys found in ``files``, with the CRC32 of the file path as ``_file``. Only key columns are read.

        Stored keys and file paths are hashed to keep the join narrow. A hash collision only causes an unnecessary
        file rewrite, because rows are replaced by their full key.
        """
        relative_path = expr(
            "url_decode(replace(substring_index(_metadata.file_path, '/', -3), '+', '%2B'))"
        )
        key_hash = xxhash64(*self.keys)
        path_checksum = crc32(relative_path) if files else lit(None)
        stored_df = self._rows(files, schema).select(
            key_hash.alias("_hash"), path_checksum.alias("_file")
        )
        return keys_df.join(stored_df, key_hash == col("_hash")).drop("_hash")

    def _files_with(self, matched_df: DataFrame, files: Collection[str]) -> set[str]:
        """Return the subset of ``files`` in which `_look_up` matched a key."""
        if not files:
            return set()
        matched_checksums = {
            row[0] for row in matched_df.select("_file").distinct().collect()
        }
        return {
            file for file in files if zlib.crc32(file.encode()) in matched_checksums
        }

    def _small_files(self, file_sizes: dict[str, int]) -> set[str]:
        small_files = [
            file for file, size in file_sizes.items() if size < SMALL_FILE_BYTES
        ]
        counts_by_partition = Counter(map(_parse_partition_value, small_files))
        return {
            file
            for file in small_files
            if counts_by_partition[_parse_partition_value(file)] >= SMALL_FILES
        }

    def _same_key(self) -> Column:
        return expr(
            " AND ".join(f"stored.{key} <=> incoming.{key}" for key in self.keys)
        )

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        partition_value = nullif(self.partition.cast("string"), lit(""))
        return rows.withColumn(
            PARTITION, coalesce(partition_value, lit(NULL_PARTITION))
        )

    def _refuse_repeated_keys(self, rows: DataFrame) -> None:
        duplicate_key = (
            rows.groupBy(*self.keys)
            .agg(count("*").alias("_rows"))
            .where("_rows > 1")
            .drop("_rows")
            .first()
        )
        if duplicate_key is not None:
            raise DuplicateKeyError(
                f"the merge source holds {duplicate_key.asDict()} more than once"
            )
