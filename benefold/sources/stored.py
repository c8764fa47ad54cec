"""Parquet tables that are written in batches and stay readable if a writer fails.

Each batch is a numbered, immutable folder that becomes visible only once Spark writes its
`_SUCCESS` marker. Writing the last batch number again supersedes the earlier attempt, which makes
micro-batch retries idempotent. Nothing is renamed, overwritten or deleted, so these guarantees also
hold on object stores; `obsolete_folders` lists what a retention policy may expire. A table supports
one writer at a time.
"""

import posixpath
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from benefold.operators import skew
from benefold.operators.joins import join_null_safe, stack
from benefold.sources.filesystem import FileSystem, unique_timestamp
from benefold.sources.parquet_files import to_struct_type, read_parquet

# Bucket count for new keyed tables. An existing table keeps the count it was created with.
BUCKETS_SETTING = "spark.benefold.table.buckets"
DEFAULT_BUCKETS = 16

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _DeliveryFolder(NamedTuple):
    """A folder holding one batch (`kind` "rows") or a compaction of batches up to `number`."""

    number: int
    kind: str
    n_buckets: int
    path: str


class _DeliveryFolders:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        compact_after: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = to_struct_type(schema).toNullable()
        self._compact_after = compact_after
        self._files = FileSystem(spark)

    def _complete_paths(self) -> list[str]:
        return sorted(
            map(posixpath.dirname, self._files.glob(self._path, "*/_SUCCESS"))
        )

    def _folders(self, before: int | None = None) -> list[_DeliveryFolder]:
        """Return the latest committed attempt of each folder, in the order they are applied."""
        latest_attempts = {}
        for path in self._complete_paths():
            number, _, _, kind, *buckets = posixpath.basename(path).split("-")
            folder = _DeliveryFolder(int(number), kind, int(*buckets or [1]), path)
            if before is None or folder.number < before:
                latest_attempts[folder.number, kind != "rows"] = folder
        return [folder for _, folder in sorted(latest_attempts.items())]

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table schema. Selecting first makes a missing column an error."""
        return df.select(self._schema.names).to(self._schema)

    def _new_path(self, number: int, kind: str) -> str:
        return posixpath.join(self._path, f"{number:010d}-{unique_timestamp()}-{kind}")

    def _write(self, df: DataFrame, number: int, kind: str = "rows") -> DataFrame:
        df.write.option(_SUCCESS_MARKER_SETTING, True).parquet(
            path := self._new_path(number, kind)
        )
        return read_parquet(self._spark, [path], df.schema)

    def next_number(self) -> int:
        """Return the latest committed batch number plus one, or 0 for a new table."""
        return max((folder.number + 1 for folder in self._folders()), default=0)

    def exists(self) -> bool:
        return bool(self._folders())


class AppendTable(_DeliveryFolders):
    """An append-only table that holds the rows of all its batches.

    Compaction is tiered: every `compact_after` batches are merged into one folder, every
    `compact_after` of those into another, and so on. Both the rewrites per row and the folders
    opened per read are therefore logarithmic in the number of batches.
    """

    def _current(self, before: int | None = None) -> list[_DeliveryFolder]:
        active = []
        for folder in self._folders(before):
            if folder.kind != "rows":
                first_number = int(folder.kind.removeprefix("from"))
                active = [
                    previous for previous in active if previous.number < first_number
                ]
            active.append(folder)
        return active

    def _scan(self, folders: Iterable[_DeliveryFolder]) -> DataFrame:
        return read_parquet(
            self._spark, [folder.path for folder in folders], self._schema
        )

    def _compact(self, end: int) -> None:
        n_batches = 1
        while end > 0 and end % (n_batches * self._compact_after) == 0:
            n_batches *= self._compact_after
        if n_batches > 1:
            merged_df = self._scan(
                f for f in self._current(end) if f.number >= end - n_batches
            )
            self._write(merged_df, end - 1, f"from{end - n_batches}")

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append `df` as batch `number` (default: the next) and return a scan of the new rows."""
        number = self.next_number() if number is None else number
        self._compact(number - 1)
        return self._write(self._conform(df), number)

    def read(
        self, number: int | None = None, *, before: int | None = None
    ) -> DataFrame:
        """Read all batches, those numbered below `before`, or only batch `number`."""
        if number is None:
            return self._scan(self._current(before))
        return self._scan(
            folder for folder in self._folders() if folder[:2] == (number, "rows")
        )

    def obsolete_folders(self) -> list[str]:
        """List the compacted or superseded folders. The last two batches are never obsolete."""
        return sorted(
            set(self._complete_paths()) - {folder.path for folder in self._current()}
        )


class KeyedTable(_DeliveryFolders):
    """A merge-on-read table in which the latest batch containing a key holds all of its rows.

    Rows are bucketed by a hash of the first key column. An upsert writes only the affected keys
    and reads only their buckets. Once a bucket accumulates `compact_after` batches, that bucket
    alone is compacted into a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 16,
        n_buckets: int | None = None,
    ):
        super().__init__(spark, path, schema, compact_after)
        self._keys = list(keys)
        self._buckets_if_new = n_buckets or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        self._stored = (
            StructType([*self._schema])
            .add("_delivery", "long")
            .add("_removed", "boolean")
        )

    def _n_buckets(self) -> int:
        return next(
            (folder.n_buckets for folder in self._folders()), self._buckets_if_new
        )

    def _bucket(self, n_buckets: int) -> Column:
        field = self._schema[self._keys[0]]
        return pmod(xxhash64(col(field.name).cast(field.dataType)), lit(n_buckets))

    def _parts(self, path: str, n_buckets: int) -> dict[int, str]:
        """Map each bucket in a folder to its partition path."""
        if n_buckets == 1:
            return {0: path}
        return {
            int(part.rpartition("=")[2]): part
            for part in self._files.glob(path, "_bucket=*")
        }

    def _layers(self, before: int | None) -> dict[int, list[str]]:
        """Map each bucket to the paths of its latest snapshot, if any, and all later batches."""
        layers = defaultdict(list)
        for folder in self._folders(before):
            for bucket, path in self._parts(folder.path, folder.n_buckets).items():
                layers[bucket] = (
                    [path] if folder.kind == "snapshot" else [*layers[bucket], path]
                )
        return layers

    def _write_buckets(
        self, df: DataFrame, number: int, kind: str, rebalance: bool = True
    ) -> dict[int, str]:
        n_buckets = self._n_buckets()
        writer = df.write
        if n_buckets > 1:
            bucketed_df = df.withColumn("_bucket", self._bucket(n_buckets))
            if rebalance:
                bucketed_df = bucketed_df.hint("rebalance", "_bucket")
            writer = bucketed_df.write.partitionBy("_bucket")
        path = self._new_path(number, f"{kind}-{n_buckets}")
        writer.option(_SUCCESS_MARKER_SETTING, True).parquet(path)
        return self._parts(path, n_buckets)

    @staticmethod
    def _tagged(df: DataFrame, number: int, *, removed: bool = False) -> DataFrame:
        metadata_cols = {
            "_delivery": lit(number).cast("bigint"),
            "_removed": lit(removed),
        }
        return df.withColumns(metadata_cols)

    def upsert(
        self,
        df: DataFrame,
        number: int | None = None,
        *,
        clear: DataFrame | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Upsert `df`, replacing all stored rows of its keys, and return a scan of the new rows.

        Keys listed in `clear` have their stored rows deleted even if `df` has no replacements.
        Without `rebalance` there is no shuffle and each task writes one file per bucket, which
        suits input that already has large partitions, such as a scan of stored files.
        """
        number = self.next_number() if number is None else number
        changes_df = self._tagged(self._conform(df), number)
        if clear is not None:
            tombstones_df = clear.select(self._keys).to(self._schema)
            changes_df = changes_df.union(
                self._tagged(tombstones_df, number, removed=True)
            )
        written_paths = self._write_buckets(changes_df, number, "rows", rebalance)
        previous_layers = self._layers(number)
        to_compact = [previous_layers[bucket] for bucket in written_paths]
        if to_compact := [
            paths for paths in to_compact if len(paths) >= self._compact_after
        ]:
            snapshot_df = self._tagged(self._merged(to_compact), number - 1)
            self._write_buckets(snapshot_df, number - 1, "snapshot")
        return self._live(
            read_parquet(self._spark, list(written_paths.values()), self._stored)
        )

    def _merged(self, layers: Sequence[list[str]]) -> DataFrame:
        base_df = read_parquet(
            self._spark, [paths[0] for paths in layers], self._stored
        )
        if not (change_paths := [path for paths in layers for path in paths[1:]]):
            return self._live(base_df)
        changes_df = read_parquet(self._spark, change_paths, self._stored)
        newest_first = Window.partitionBy(self._keys).orderBy(desc("_delivery"))
        latest_df = changes_df.withColumn("_age", rank().over(newest_first)).filter(
            "_age = 1"
        )
        unchanged_df = join_null_safe(
            base_df, changes_df.select(self._keys), self._keys, "left_anti"
        )
        return self._live(unchanged_df).union(self._live(latest_df))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table as it was prior to batch `before`."""
        return self._merged(list(self._layers(before).values()))

    def _layers_of(self, df: DataFrame, before: int | None) -> list[list[str]]:
        layers, n_buckets = self._layers(before), self._n_buckets()
        if len(layers) > 1:
            buckets = {
                row[0]
                for row in df.select(self._bucket(n_buckets)).distinct().collect()
            }
            layers = {bucket: layers[bucket] for bucket in buckets & layers.keys()}
        return list(layers.values())

    def read_keys_of(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but return only rows that match `df` on the key columns it contains.

        `df` must contain the first key column. It is evaluated once here for bucket pruning.
        """
        join_keys = [key for key in self._keys if key in df.columns]
        stored_df = self._merged(self._layers_of(df, before))
        return join_null_safe(
            stored_df, df.select(join_keys).distinct(), join_keys, "left_semi"
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders no longer needed to read the table or retry its last batch."""
        versions = self._layers(None), self._layers(self.next_number() - 1)
        in_use = [
            path for layers in versions for paths in layers.values() for path in paths
        ]
        return sorted(
            set(self._complete_paths()) - {*in_use, *map(posixpath.dirname, in_use)}
        )

    def _live(self, tagged_df: DataFrame) -> DataFrame:
        return tagged_df.filter(~col("_removed").eqNullSafe(True)).select(
            self._schema.names
        )


class SummedTable(KeyedTable):
    """A table of totals: a batch increments the values of its keys instead of replacing them.

    Writes read no existing rows until a bucket is compacted. Rows that share the first key column
    form a group and are summed in one task, so the other keys must have bounded cardinality, as
    calendar dates do.
    """

    def add(self, totals_df: DataFrame, number: int | None = None) -> DataFrame:
        """Add `totals_df` (one row per key) as batch `number` and return a scan of the new rows."""
        return self.upsert(totals_df, number, rebalance=False)

    def _additions(self, layers: Sequence[list[str]]) -> DataFrame:
        return read_parquet(
            self._spark, [path for paths in layers for path in paths], self._schema
        )

    def _summed(self, deltas_df: DataFrame, *extra_keys: str) -> DataFrame:
        value_fields = [field for field in self._schema if field.name not in self._keys]
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in value_fields
        )
        return (
            deltas_df.repartition(self._keys[0])
            .groupBy(*self._keys, *extra_keys)
            .agg(*sums)
        )

    def _merged(self, layers: Sequence[list[str]]) -> DataFrame:
        return self._summed(self._additions(layers))

    def read_groups(self, groups_df: DataFrame) -> DataFrame:
        """Read the totals for `groups_df`, which holds distinct values of the first key column.

        `groups_df` should be cheap to count. The aggregation takes one shuffle, and windows over a
        group reuse its partitioning. If there are too many groups to broadcast, they are included
        in that shuffle as marker rows.
        """
        key = self._keys[0]
        deltas_df = self._additions(self._layers_of(groups_df, None))
        if groups_df.count() <= skew.MAX_BROADCAST_ROWS:
            return self._summed(
                join_null_safe(deltas_df, broadcast(groups_df), [key], "semi")
            )
        markers_df = groups_df.select(key, lit(True).alias("_marker"))
        return (
            self._summed(stack([deltas_df, markers_df]), "_marker")
            .withColumn("_wanted", F.max("_marker").over(Window.partitionBy(key)))
            .filter(col("_wanted") & col("_marker").isNull())
            .select(self._schema.names)
        )
