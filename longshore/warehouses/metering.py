"""Row count and task time metrics for Spark's native writers, without passing rows through Python."""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from longshore.results import LoadResult, PartitionResult

# The sketch that counts rows per task is exact up to this many tasks.
_MAX_TRACKED_TASKS = 1_000_000

# The low 33 bits of this id hold the row index within a task.
_IS_FIRST_ROW_SQL = f"monotonically_increasing_id() & {2**33 - 1} = 0"
_CURRENT_MILLIS_SQL = (
    "CAST(java_method('java.lang.System', 'currentTimeMillis') AS BIGINT)"
)


class WriteMeter:
    """Collects row counts and task start times during a single write of ``rows``.

    Metrics are observed in the write stage, where Spark keeps one attempt's metrics per task, so
    retries and lost executors cause no double counting. Only rows matching ``where`` count as sent.
    """

    needs_each_task = False

    def __init__(self, df: DataFrame, *extra_metrics: str, where: str = "true"):
        metrics = [
            f"count(if({where}, 1, NULL)) AS rows",
            "count(*) AS all_rows",
            f"count(if({_IS_FIRST_ROW_SQL}, 1, NULL)) AS tasks",
            f"sum(if({_IS_FIRST_ROW_SQL}, {_CURRENT_MILLIS_SQL}, 0D)) AS start_total",
            *extra_metrics,
        ]
        self._observation = Observation()
        self.rows = df.observe(self._observation, *map(F.expr, metrics))

    @functools.cached_property
    def _metrics(self) -> dict:
        return self._observation.get

    @property
    def rows_sent(self) -> int:
        """The number of rows sent to the writer. Only access this after the write completes."""
        return self._metrics["rows"]

    @property
    def tasks(self) -> int:
        """The number of tasks that wrote at least one row."""
        return self._metrics["tasks"]

    @property
    def rows_set_aside(self) -> int:
        """The number of written rows that do not match ``where``."""
        return self._metrics["all_rows"] - self.rows_sent

    def result(self, task_stats: Sequence[Row]) -> LoadResult:
        """Combine observed metrics with the audited ``tasks``, ``rows`` and ``finished_at`` totals."""
        num_tasks, rows_loaded, total_end_ms = (
            sum(stats[name] for stats in task_stats)
            for name in ("tasks", "rows", "finished_at")
        )
        total_start_ms = (
            num_tasks * self._metrics["start_total"] / self.tasks if num_tasks else 0
        )
        return LoadResult(
            self.rows_sent,
            rows_loaded,
            max(round(total_end_ms - total_start_ms), 0) / 1000,
        )


class PartitionMeter(WriteMeter):
    """Also collects per-partition metrics, which slows writes of narrow tables by about 20%.

    Above one million tasks, it reports only totals rather than per-partition estimates.
    """

    def __init__(self, df: DataFrame):
        start_expr = f"if({_IS_FIRST_ROW_SQL}, {_CURRENT_MILLIS_SQL}, NULL) AS _start"
        super().__init__(
            df.selectExpr("*", "spark_partition_id() AS _task", start_expr),
            f"approx_top_k(_task, {_MAX_TRACKED_TASKS}, {_MAX_TRACKED_TASKS}) AS task_rows",
            "collect_list(if(_start IS NULL, NULL, (_task, _start))) AS task_starts",
        )
        self.rows = self.rows.drop("_task", "_start")

    @property
    def needs_each_task(self) -> bool:
        """Whether ``result`` requires one row of statistics per task."""
        return self.tasks <= _MAX_TRACKED_TASKS

    def result(self, task_stats: Sequence[Row]) -> LoadResult:
        if not self.needs_each_task:
            return super().result(task_stats)
        sent_counts = dict(self._metrics["task_rows"])
        start_times = dict(self._metrics["task_starts"])
        stats_by_task = {
            stats.task: (stats.rows, stats.finished_at) for stats in task_stats
        }
        partitions = []
        for task in start_times.keys() | stats_by_task.keys():
            rows_loaded, end_ms = stats_by_task.get(task, (0, 0))
            seconds = max(end_ms - start_times.get(task, end_ms), 0) / 1000
            partitions.append(
                PartitionResult(task, sent_counts.get(task, 0), rows_loaded, seconds)
            )
        return dataclasses.replace(LoadResult.of(partitions), rows_sent=self.rows_sent)
