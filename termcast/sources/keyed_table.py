"""A keyed Parquet table whose upsert and lookup costs scale with the affected data, not the table size."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termcast.session import get_shuffle_partitions
from termcast.sources import files

MAX_BROADCAST_KEYS = 500_000

_MANIFEST = "_manifest.json"

# Maximum number of 64-bit words in the bitmap filter used when there are too many keys to broadcast.
_KEY_FILTER_WORDS = 1_000_000

# A bucket's layers as (version, row count) pairs, oldest first.
Layers = Sequence[Sequence[int]]

# Versions written by this run, by table path. Only these are eligible for deletion.
_versions_written: dict[str, set[int]] = defaultdict(set)


class _ReadFilter(NamedTuple):
    """The buckets to scan and, optionally, the first-key values to filter on (`wanted`, duplicates allowed)."""

    buckets: Mapping[int, Layers]
    wanted: DataFrame | None = None
    is_few: bool = True

    def at_scan(self, rows: DataFrame) -> DataFrame:
        """Filter rows by key without shuffling them. Large key sets leave false positives for `after_shuffle`."""
        if self.wanted is None:
            return rows
        if self.is_few:
            return rows.join(
                F.broadcast(self.wanted.distinct()), self.wanted.columns, "left_semi"
            ).select(rows.columns)
        key_hash = F.xxhash64(*self.wanted.columns)
        word = F.pmod(F.shiftright(key_hash, 6), _KEY_FILTER_WORDS)
        bit = F.pmod(key_hash, 64).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        keys_df = self.wanted.select(
            [
                F.col(key).try_cast(rows.schema[key].dataType)
                for key in self.wanted.columns
            ]
        )
        bitmap = keys_df.groupBy(word.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        return rows.join(
            F.broadcast(bitmap),
            (word == F.col("_word")) & (F.bit_get("_bits", bit) == 1),
            "left_semi",
        )

    def after_shuffle(self, rows: DataFrame) -> DataFrame:
        if self.is_few:
            return rows
        return rows.join(
            self.wanted.distinct(), self.wanted.columns, "left_semi"
        ).select(rows.columns)


class KeyedTable:
    """A merge-on-read table with one row per key, hash-bucketed by the first key column.

    Each bucket has a base layer followed by delta layers. Every write goes to a new version directory and is
    committed by writing a manifest of all layers there, so an interrupted write leaves the table unchanged.
    Concurrent writers are not supported.

    A run deletes its own superseded versions at the next compaction or replacement. Versions from earlier
    runs are left to the owner's retention policy; `superseded_folders` lists them.

    Args:
        order: columns used to deduplicate rows by key. The highest values take precedence, then the latest write.
        compact_after: maximum number of delta layers per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order = list(order)
        self.compact_after = compact_after

    @property
    def version(self) -> int:
        """The current table version, which increases with every commit; 0 before the first write."""
        return self._manifest().get("version", 0)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. If given, the first-key values in `matching` prune buckets and filter rows."""
        df = self.read_if_any(matching)
        if df is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return df

    def read_if_any(self, matching: DataFrame | None = None) -> DataFrame | None:
        """Like `read`, but return None if the table does not exist yet."""
        if not (manifest := self._manifest()):
            return None
        merged_df = self._overlaid(manifest, self._select(manifest, matching))
        return merged_df.filter("NOT _removed").drop("_version", "_removed")

    def alongside(self, rows: DataFrame, matching: DataFrame) -> DataFrame:
        """Union new rows (at most one per key) with the same columns of `read(matching)`, flagged by `_stored`.

        `matching` must contain the first-key values of the new rows. New and stored rows share one shuffle on
        that key, which downstream windows over the key and an upsert of their result can reuse.
        """
        new_df = rows.withColumn("_stored", F.lit(False))
        if not (manifest := self._manifest()):
            return new_df.repartition(get_shuffle_partitions(self.spark), self.keys[0])
        read_filter = self._select(manifest, matching)
        stored_df = read_filter.at_scan(
            self._scan(manifest, read_filter.buckets)
        ).withColumn("_stored", F.lit(True))
        df = new_df.unionByName(stored_df, allowMissingColumns=True).repartition(
            len(manifest["buckets"]), self.keys[0]
        )
        current_df = self._winners(df, "_stored").filter("_removed IS NOT TRUE")
        return read_filter.after_shuffle(current_df.select(new_df.columns))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, using one bucket per shuffle partition."""
        self._expire()
        layer_df = rows.withColumns({"_version": F.lit(0), "_removed": F.lit(False)})
        self._add_layer(layer_df, [[]] * get_shuffle_partitions(self.spark))

    def upsert(self, rows: DataFrame, remove: Column | None = None) -> None:
        """Insert or update rows (at most one per key), deleting keys for which `remove` is true."""
        remove = F.lit(False) if remove is None else remove.eqNullSafe(True)
        if not (manifest := self._manifest()):
            self.replace(rows.filter(~remove))
            return
        layer_df = rows.withColumns(
            {"_version": F.lit(manifest["version"]), "_removed": remove}
        )
        self._compact(self._add_layer(layer_df, manifest["buckets"]))

    def superseded_folders(self) -> list[str]:
        """Return the version directories that the table no longer references."""
        return [self._folder(version) for version in sorted(self._superseded())]

    def _select(self, manifest: dict, matching: DataFrame | None) -> _ReadFilter:
        """Build a read filter. Buckets are exact; the key count is approximate, as it only picks the join strategy."""
        buckets = dict(enumerate(manifest["buckets"]))
        if matching is None:
            return _ReadFilter(buckets)
        keys_df = matching.select(self.keys[0])
        counts = dict(
            keys_df.groupBy(self._bucket(len(buckets)))
            .agg(F.approx_count_distinct(self.keys[0]))
            .collect()
        )
        return _ReadFilter(
            {i: buckets[i] for i in counts},
            keys_df,
            sum(counts.values()) <= MAX_BROADCAST_KEYS,
        )

    def _scan(self, manifest: dict, buckets: Mapping[int, Layers]) -> DataFrame:
        paths = [
            f"{self._folder(version)}/_bucket={bucket}"
            for bucket in buckets
            for version, _ in buckets[bucket]
        ]
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def _winners(self, df: DataFrame, *within: str) -> DataFrame:
        dedup_window = Window.partitionBy(*self.keys, *within).orderBy(
            *map(F.desc, [*self.order, "_version"])
        )
        return (
            df.withColumn("_rank", F.row_number().over(dedup_window))
            .filter("_rank = 1")
            .drop("_rank")
        )

    def _overlaid(self, manifest: dict, read_filter: _ReadFilter) -> DataFrame:
        """Merge layers into one row per key, including tombstones. Buckets without deltas skip the join."""

        def scan(layers: Mapping[int, Layers]) -> DataFrame:
            return read_filter.at_scan(self._scan(manifest, layers))

        buckets = read_filter.buckets
        base_only_df = scan(
            {bucket: layers for bucket, layers in buckets.items() if len(layers) == 1}
        )
        if not (
            delta_layers := {
                bucket: layers[1:]
                for bucket, layers in buckets.items()
                if len(layers) > 1
            }
        ):
            return read_filter.after_shuffle(base_only_df)
        base_df = scan({bucket: buckets[bucket][:1] for bucket in delta_layers})
        delta_df = scan(delta_layers)
        if (
            sum(n_rows for layers in delta_layers.values() for _, n_rows in layers)
            > MAX_BROADCAST_KEYS
        ):
            return read_filter.after_shuffle(
                base_only_df.unionByName(self._winners(delta_df.unionByName(base_df)))
            )
        keys_df = F.broadcast(delta_df.select(self.keys))
        candidates_df = (
            delta_df.unionByName(base_df.join(keys_df, self.keys, "left_semi"))
            if self.order
            else delta_df
        )
        unchanged_df = base_df.join(keys_df, self.keys, "left_anti")
        return read_filter.after_shuffle(
            base_only_df.unionByName(self._winners(candidates_df)).unionByName(
                unchanged_df
            )
        )

    def _compact(self, manifest: dict) -> None:
        """Compact the newest layers of each bucket that has more than `compact_after` layers."""
        buckets = manifest["buckets"]
        starts = {
            i: _find_compaction_start(layers)
            for i, layers in enumerate(buckets)
            if len(layers) > self.compact_after
        }
        if starts:
            self._expire()
            merged_df = self._overlaid(
                manifest,
                _ReadFilter({i: buckets[i][start:] for i, start in starts.items()}),
            )
            includes_base = self._bucket(len(buckets)).isin(
                [bucket for bucket, start in starts.items() if start == 0]
            )
            retained_layers = [
                layers[: starts.get(bucket)] for bucket, layers in enumerate(buckets)
            ]
            self._add_layer(
                merged_df.filter(~(F.col("_removed") & includes_base)), retained_layers
            )

    def _add_layer(self, df: DataFrame, buckets: Sequence[Layers]) -> dict:
        """Commit a layer on top of the given ones. Files are sorted by the last key so filters on it can skip pages."""
        version = 1 + max(self._versions(), default=0)
        bucketed_df = df.repartition(len(buckets), self.keys[0]).withColumn(
            "_bucket", self._bucket(len(buckets))
        )
        sorted_df = bucketed_df.sortWithinPartitions("_bucket", *reversed(self.keys))
        sorted_df.write.partitionBy("_bucket").parquet(
            self._folder(version), compression="zstd"
        )
        _versions_written[self.path].add(version)

        written_df = self.spark.read.schema(bucketed_df.schema).parquet(
            self._folder(version)
        )
        new_layers = {
            bucket: [(version, n_rows)]
            for bucket, n_rows in written_df.groupBy("_bucket").count().collect()
        }
        buckets = [
            [*layers, *new_layers.get(bucket, [])]
            for bucket, layers in enumerate(buckets)
        ]
        manifest = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "buckets": buckets,
        }
        files.write_json(self.spark, f"{self._folder(version)}/{_MANIFEST}", manifest)
        return manifest

    def _bucket(self, n_buckets: int) -> Column:
        """Return the bucket ID. It matches Spark's hash partitioning, so each task writes one bucket."""
        return F.pmod(F.hash(self.keys[0]), n_buckets)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:09d}"

    def _versions(self) -> list[int]:
        return [
            int(name)
            for name in files.list_directory(self.spark, self.path)
            if name.isdecimal()
        ]

    def _manifest(self) -> dict:
        """Return the latest complete manifest, or an empty dict if there is none."""
        for version in reversed(self._versions()):
            try:
                if manifest := files.read_json(
                    self.spark, f"{self._folder(version)}/{_MANIFEST}"
                ):
                    return manifest
            except ValueError:
                continue
        return {}

    def _superseded(self) -> set[int]:
        manifest = self._manifest()
        live_versions = {
            version for layers in manifest.get("buckets", []) for version, _ in layers
        }
        return {
            version
            for version in self._versions()
            if version < manifest.get("version", 0)
        } - live_versions

    def _expire(self) -> None:
        for version in self._superseded() & _versions_written[self.path]:
            file_system, location = files.locate(self.spark, self._folder(version))
            file_system.delete(location, True)
            _versions_written[self.path].remove(version)


def _find_compaction_start(layers: Layers) -> int:
    """Return the first layer index to compact: the newest two, plus older ones no larger than all newer combined."""
    start = len(layers) - 2
    while start > 0 and layers[start - 1][1] <= sum(
        n_rows for _, n_rows in layers[start:]
    ):
        start -= 1
    return start
