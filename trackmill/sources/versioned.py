"""A versioned Parquet table whose upserts and deletes only process the affected partitions."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from trackmill.sources.storage import list_folder, read_text_file, write_note
from trackmill.sources.tables import broadcast_if_small, create_small_table, total_bytes

BUCKETS = 8
CHANGES_PER_SNAPSHOT = 20

# Maps each partition to its snapshot and change folders, oldest first.
VersionChains = dict[int, list[str]]


class VersionedTable:
    """A merge-on-read table of versioned folders, each holding partition snapshots or one batch's changes.

    Rows are hash-partitioned by key into ``buckets`` partitions, or partitioned by ``part``, an integer SQL
    expression over the key. The first write fixes the partitioning; aim for a few gigabytes per partition. Key
    lookups read only the relevant partitions, and each partition is compacted once it accumulates enough changes.

    A version is visible only after it is committed and is immutable from then on, so an interrupted write
    leaves the table unchanged and rewriting a version is a no-op. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        buckets: int = BUCKETS,
        part: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.key = list(key)
        bucket_expr = f"pmod(xxhash64({', '.join(key)}), {buckets})" if key else "0"
        self.part = self._contents().get("part", part or bucket_expr)

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max(self._finished(), default=None)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table as it was before version ``before``.

        ``parts`` restricts the read to those partitions. ``matching`` takes precedence and restricts it to the
        keys in that DataFrame. If the keys are small enough, they are broadcast so the lookup needs no shuffle.
        """
        chains = self._chains(before)
        if chains and matching is not None:
            n_bytes, parts = matching.agg(
                total_bytes(*self.key), F.collect_set(F.expr(self.part))
            ).first()
            matching = broadcast_if_small(matching.select(*self.key), n_bytes)
        return self._resolve(
            chains if parts is None else {part: chains.get(part, []) for part in parts},
            matching,
        )

    def changes_after(self, version: int) -> DataFrame:
        """Return all rows passed to ``merge`` after ``version``, including deletes."""
        later_folders = [
            name
            for committed_version, name in self._finished().items()
            if committed_version > version
        ]
        return self._scan("changes", later_folders).select(*self.schema.names)

    def replace(self, version: int, rows: DataFrame) -> None:
        """Overwrite the table by committing ``rows`` as a full snapshot at ``version``."""
        name = f"{version:010d}.snapshot"
        if version not in self._finished():
            self._finish(
                name,
                {
                    part: [name]
                    for part in self._write(name, rows.select(*self.schema.names))
                },
            )

    def merge(
        self, version: int, rows: DataFrame, delete: Column | None = None
    ) -> None:
        """Upsert ``rows`` (one per key) as ``version``, deleting the keys where ``delete`` is true."""
        if version in self._finished():
            return
        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        metadata_cols = [
            is_deleted.alias("_deleted"),
            F.lit(version).cast("bigint").alias("_version"),
        ]
        changes_folder, snapshot_folder, chains = (
            f"{version:010d}.changes",
            f"{version:010d}.snapshot",
            self._chains(),
        )
        for part in self._write(
            changes_folder, rows.select(*self.schema.names, *metadata_cols)
        ):
            chains.setdefault(part, []).append(changes_folder)
        if chains_to_compact := {
            part: chain
            for part, chain in chains.items()
            if len(chain) >= CHANGES_PER_SNAPSHOT
        }:
            non_empty_parts = self._write(
                snapshot_folder, self._resolve(chains_to_compact)
            )
            chains |= {
                part: [snapshot_folder] if part in non_empty_parts else []
                for part in chains_to_compact
            }
        self._finish(changes_folder, chains)

    def expired_folders(self, keep_versions: int = 2) -> list[str]:
        """List old folders that the latest ``keep_versions`` versions do not reference, for external cleanup.

        The default retains two versions because replaying a streaming batch also reads the previous one.
        """
        commits = self._finished()
        retained = sorted(commits)[-keep_versions:]
        referenced = {
            name
            for version in retained
            for chain in self._chains(version + 1).values()
            for name in chain
        }
        older = (
            name
            for name in list_folder(self.spark, self.path)
            if retained and name < f"{retained[0]:010d}"
        )
        return [
            f"{self.path}/{name}"
            for name in sorted(older)
            if name[0].isdigit() and name not in referenced
        ]

    def _resolve(
        self, chains: VersionChains, matching: DataFrame | None = None
    ) -> DataFrame:
        folders = [
            f"{name}/part={part}" for part, chain in chains.items() for name in chain
        ]
        snapshot = self._scan("snapshot", folders, matching)
        changes = self._scan("changes", folders, matching)
        max_changes = max(
            (
                sum(name.endswith(".changes") for name in chain)
                for chain in chains.values()
            ),
            default=0,
        )
        if not max_changes:
            return snapshot
        unchanged = snapshot.join(changes.select(*self.key), self.key, "left_anti")
        if max_changes > 1:
            changes = (
                changes.groupBy(*self.key)
                .agg(F.max_by(F.struct("*"), "_version").alias("row"))
                .select("row.*")
            )
        return (
            changes.filter(~F.col("_deleted"))
            .select(*self.schema.names)
            .unionByName(unchanged)
        )

    def _scan(
        self, kind: str, folders: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        metadata_fields = [
            StructField("_deleted", BooleanType()),
            StructField("_version", LongType()),
        ]
        schema = (
            StructType([*self.schema, *metadata_fields])
            if kind == "changes"
            else self.schema
        )
        paths = [f"{self.path}/{folder}" for folder in folders if f".{kind}" in folder]
        if not paths:
            return create_small_table(self.spark, [], schema)
        rows = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return (
            rows
            if matching is None
            else rows.join(matching, self.key, "left_semi").select(*schema.names)
        )

    def _write(self, name: str, rows: DataFrame) -> set[int]:
        """Write ``rows`` to the named folder and return the IDs of the non-empty partitions."""
        # Without rebalancing, even a tiny batch could write one file per table partition per shuffle partition.
        rebalanced = rows.withColumn("part", F.expr(self.part)).hint(
            "rebalance", "part"
        )
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("part").parquet(f"{self.path}/{name}")
        entries = list_folder(self.spark, f"{self.path}/{name}")
        return {
            int(entry.removeprefix("part="))
            for entry in entries
            if entry.startswith("part=")
        }

    def _finish(self, name: str, chains: VersionChains) -> None:
        write_note(
            self.spark,
            f"{self.path}/{name}/_contents.json",
            json.dumps({"part": self.part, "chains": chains}),
        )
        write_note(self.spark, f"{self.path}/_finished/{name}")

    def _chains(self, before: int | None = None) -> VersionChains:
        return {
            int(part): chain
            for part, chain in self._contents(before).get("chains", {}).items()
        }

    def _contents(self, before: int | None = None) -> dict:
        names = [
            name
            for version, name in self._finished().items()
            if before is None or version < before
        ]
        return (
            json.loads(
                read_text_file(self.spark, f"{self.path}/{max(names)}/_contents.json")
            )
            if names
            else {}
        )

    def _finished(self) -> dict[int, str]:
        commit_markers = list_folder(self.spark, f"{self.path}/_finished")
        return {
            int(name.partition(".")[0]): name
            for name in commit_markers
            if name[0].isdigit()
        }
