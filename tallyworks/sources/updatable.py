"""A Parquet table that applies change batches without a full rewrite and stays readable during writes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources import files


class UpdatableTable:
    """A single-writer table made up of an optional initial snapshot and numbered change batches.

    ``merge_fn`` reduces any union of initial rows, changes and its own earlier output to the current rows,
    for example by summing counts or keeping the latest row per key.

    Each batch is written to its own directory and committed with a marker file, so an interrupted write
    leaves the previous state intact and replays are idempotent. Batch ``n`` also compacts earlier batches,
    following the carries of a binary counter: directory 12 holds batches 9 to 12 and directory 8 holds 1 to 8.
    Both the rewrites per change and the directories per read are therefore limited to about log2(batches).
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._location = location
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge_fn

    def last_batch(self) -> int:
        """Return the number of committed change batches, using binary search to avoid listing them all."""
        upper_bound = 1
        while self._is_complete(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda batch_id: not self._is_complete(batch_id),
        )

    def live_folders(self) -> list[str]:
        """Return the current snapshot's directories. Other ``batch-*`` directories only serve in-flight readers."""
        batch_ids = _get_covering_batch_ids(self.last_batch()) + (
            [0] if self._is_complete(0) else []
        )
        return [self._folder(batch_id) for batch_id in batch_ids]

    def initialise(self, df: DataFrame) -> None:
        """Write the initial snapshot unless it is already committed."""
        if not self._is_complete(0):
            self._write(df, 0)

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> bool:
        """Merge ``changes`` as the next batch (1-based). Return False if ``batch_id`` is already committed."""
        last_id = self.last_batch()
        if batch_id is not None and batch_id <= last_id:
            return False
        if batch_id is not None and batch_id > last_id + 1:
            raise ValueError(
                f"{self._location} ends at batch {last_id} and cannot take batch {batch_id}"
            )
        paths_to_compact = [
            self._folder(old_id)
            for old_id in _get_covering_batch_ids(last_id)
            if old_id not in _get_covering_batch_ids(last_id + 1)
        ]
        batch_df = changes.select(*self._schema.names)
        self._write(
            self._merge(
                self._scan(paths_to_compact).union(batch_df)
                if paths_to_compact
                else batch_df
            ),
            last_id + 1,
        )
        return True

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the latest committed snapshot. ``key_filter`` runs before the merge and must keep or drop whole keys."""
        paths = self.live_folders()
        df = key_filter(self._scan(paths))
        return self._merge(df).to(self._schema) if len(paths) > 1 else df

    def _folder(self, batch_id: int) -> str:
        return f"{self._location}/batch-{batch_id:09d}"

    def _marker(self, batch_id: int) -> str:
        return f"{self._location}/_complete/{batch_id:09d}"

    def _is_complete(self, batch_id: int) -> bool:
        return files.exists(self._spark, self._marker(batch_id))

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, batch_id: int) -> None:
        df.to(self._schema).write.mode("overwrite").parquet(self._folder(batch_id))
        files.write_text(self._spark, self._marker(batch_id), "")


def _get_covering_batch_ids(batch_id: int) -> list[int]:
    """Return the IDs of the directories covering batches 1 to ``batch_id``, e.g. 13, 12 and 8 for 13."""
    batch_ids = []
    while batch_id:
        batch_ids.append(batch_id)
        batch_id &= batch_id - 1
    return batch_ids
