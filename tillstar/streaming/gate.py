"""A data quality gate between a stream and its downstream consumers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.quality import Rules, drop_failing, passes_all, rule_metrics
from tillstar.sources.delivery import LOAD_TIME
from tillstar.sources.table import Table
from tillstar.sources.versions import Progress
from tillstar.streaming.runner import process_incrementally
from tillstar.threads import map_parallel

RULE_LOG_SCHEMA = """
    batch_id bigint, loaded_at timestamp, rule_name string, checked_rows bigint, failed_rows bigint,
    dropped_rows bigint
"""


@dataclass(frozen=True)
class QualityGate:
    """Appends rows that pass all `rules` to `stage`, and per-batch rule metrics to `log`."""

    rules: Rules
    stage: Table
    log: Table

    def check(self, batch_df: DataFrame, progress: Progress) -> None:
        """Validate one batch. Each table tracks its progress, so replays skip committed writes."""
        map_parallel(
            lambda step: step(batch_df, progress), [self._count, self._pass_on]
        )

    def follow(self, source: Table) -> None:
        """Validate new rows in `source`. `log` and `stage` each resume from their own offset."""
        steps = [(self.log, self._count), (self.stage, self._pass_on)]
        map_parallel(lambda step: process_incrementally(source, *step), steps)

    def _pass_on(self, batch_df: DataFrame, progress: Progress) -> None:
        self.stage.append(drop_failing(batch_df, self.rules), progress)

    def _count(self, batch_df: DataFrame, progress: Progress) -> None:
        """Log one `RULE_LOG_SCHEMA` row per load and rule.

        `dropped_rows` counts the rows that fail any rule.
        """
        if LOAD_TIME not in batch_df.columns:
            batch_df = batch_df.withColumn(LOAD_TIME, F.lit(None).cast("timestamp"))
        dropped_count = F.count_if(~passes_all(self.rules))
        metrics_df = rule_metrics(
            batch_df, self.rules, [LOAD_TIME], dropped_rows=dropped_count
        ).select(
            F.lit(max(progress.values())).cast("bigint").alias("batch_id"),
            LOAD_TIME,
            "rule_name",
            F.expr("passed_rows + failed_rows AS checked_rows"),
            "failed_rows",
            "dropped_rows",
        )
        self.log.append(metrics_df, progress)
