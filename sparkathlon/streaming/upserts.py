"""A keyed result table that supports streaming upserts and deletes on plain Parquet."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.operators.joins import lookup_join
from sparkathlon.runtime import materialize, create_local_df
from sparkathlon.sources.folders import list_dir, find_latest_run, next_run_path
from sparkathlon.streaming.periods import periods_containing

COMPACTION_INTERVAL = 16

_PERIOD_COLUMN = "period"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch writes a directory of changed rows, and reads use the latest version per key.

    A directory becomes visible only when complete and is never rewritten, so retrying a batch after a crash neither
    loses nor duplicates rows. Every ``merge_every`` directories of equal batch span are compacted into one, which
    readers use instead. This limits both read and write amplification.

    If set, ``period`` is the partition expression. For rows that represent time intervals, use the enclosing period.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    merge_every: int = COMPACTION_INTERVAL
    period: Column | None = None

    def upsert(
        self, batch_id: int, rows: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert a batch's ``rows`` and delete the ``withdrawn`` rows, unless their key also appears in ``rows``."""
        changes_df = rows.withColumn("_version", F.lit(2 * batch_id + 1).cast("long"))
        if withdrawn is not None:
            changes_df = changes_df.unionByName(
                withdrawn.withColumn("_version", F.lit(2 * batch_id).cast("long"))
            )
        self._write_once(batch_id, 1, changes_df)
        span = self.merge_every
        while (batch_id + 1) % span == 0:
            self._write_once(
                batch_id,
                span,
                self._newest(
                    self.history(since=batch_id + 1 - span, before=batch_id + 1)
                ),
            )
            span *= self.merge_every

    def history(
        self,
        since: int = 0,
        before: float = math.inf,
        periods: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the stored row versions for batches in ``[since, before)``, optionally limited to ``periods``."""
        paths = []
        for name in reversed(list_dir(self.spark, self.folder)):
            last_batch_id, span = map(int, name.split("-"))
            if since + span <= last_batch_id + 1 <= before and (
                path := find_latest_run(self.spark, f"{self.folder}/{name}")
            ):
                paths.append(path)
                before = last_batch_id + 1 - span
        if periods is not None:
            partition_dirs = {f"{_PERIOD_COLUMN}={period}" for period in periods}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in list_dir(self.spark, path)
                if name in partition_dirs
            ]
        empty_df = self._empty()
        return (
            self.spark.read.schema(empty_df.schema).parquet(
                *paths, recursiveFileLookup=True
            )
            if paths
            else empty_df
        )

    def history_around(
        self, events_df: DataFrame, entity_col: str, time_col: str, before: int
    ) -> DataFrame:
        """Return row versions whose period contains an event for the same entity. Other partitions are pruned."""
        days_df = events_df.select(
            entity_col, F.to_date(time_col).alias("day")
        ).distinct()
        lookup_df = materialize(
            days_df.select(
                entity_col, F.explode(periods_containing("day")).alias(_PERIOD_COLUMN)
            ).distinct()
        )
        periods = [
            period
            for (period,) in lookup_df.select(_PERIOD_COLUMN).distinct().collect()
        ]
        history_df = self.history(before=before, periods=periods)
        with_period_df = history_df.withColumn(_PERIOD_COLUMN, self.period)
        return lookup_join(
            with_period_df, lookup_df, [entity_col, _PERIOD_COLUMN], "left_semi"
        ).select(*history_df.columns)

    def current(self, history_df: DataFrame | None = None) -> DataFrame:
        """Return the latest snapshot of the table or a subset of its :meth:`history`. Even versions are tombstones."""
        latest_df = self._newest(self.history() if history_df is None else history_df)
        return latest_df.filter(F.col("_version") % 2 == 1).drop("_version")

    def _empty(self) -> DataFrame:
        return create_local_df(self.spark, [], f"{self.schema}, _version bigint")

    def _newest(self, history_df: DataFrame) -> DataFrame:
        latest_values = (
            F.max_by(name, "_version").alias(name)
            for name in history_df.columns
            if name not in self.key
        )
        return (
            history_df.groupBy(*self.key)
            .agg(*latest_values)
            .select(*history_df.columns)
        )

    def _write_once(self, last_batch_id: int, span: int, rows: DataFrame) -> None:
        batch_dir = f"{self.folder}/{last_batch_id:010d}-{span:010d}"
        if find_latest_run(self.spark, batch_dir) is not None:
            return
        # AQE is disabled in a stateful stream's session. The union moves the plan to the table's session.
        rows = self._empty().unionByName(rows)
        if self.period is None:
            rows.write.parquet(next_run_path(self.spark, batch_dir))
        else:
            # Rebalance so that small partitions get a single file and skewed ones are split across tasks.
            rebalanced_df = rows.withColumn(_PERIOD_COLUMN, self.period).hint(
                "rebalance", _PERIOD_COLUMN
            )
            rebalanced_df.write.parquet(
                next_run_path(self.spark, batch_dir), partitionBy=_PERIOD_COLUMN
            )
