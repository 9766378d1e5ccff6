"""Sessionize the edit stream by site."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from plugatlas.functions.times import MICROS_PER_MINUTE, period_start
from plugatlas.jobs import job
from plugatlas.operators.edits import filter_by_sites
from plugatlas.sources.datasets import UPDATES
from plugatlas.storage.scratch import materialize_with_count, temporary_checkpoints
from plugatlas.streaming.base import StreamJob
from plugatlas.streaming.repeats import deduplicate_stream

# A gap longer than this between consecutive edits starts a new session.
SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE


class EditSessions(StreamJob):
    """Merges each micro-batch's new edits into the stored sessions of the affected sites.

    Without a watermark, Spark's session window would re-emit every session in every batch. This job rewrites
    only the affected sites. Edits are pre-aggregated into half-hour buckets, within which they always share a
    session, so a site's window partition holds at most two rows per hour, regardless of edit volume.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        edits = deduplicate_stream(
            stream_df.select("update_id", "id", "modified_at"), "update_id"
        )
        spans = edits.select(
            col("id").alias("site_id"),
            col("modified_at").alias("session_start"),
            col("modified_at").alias("session_end"),
            lit(1).alias("updates"),
            col("update_id").alias("last_update_id"),
        )
        return spans.writeStream.foreachBatch(self._merge)

    @temporary_checkpoints()
    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        spans, span_count = materialize_with_count(
            _aggregate_spans(
                batch_df, period_start(col("session_start"), SESSION_GAP_MICROS)
            )
        )
        table = self.table("sessions")
        if version := table.version():
            # Counts are additive, so skip a replayed batch that has already been committed.
            if version.labels["batch"] >= batch_id:
                return
            spans = filter_by_sites(table.read(), spans, span_count).unionByName(spans)
        table.merge(merge_spans(spans), ["site_id"], batch=batch_id)

    def result(self) -> DataFrame:
        return self.table("sessions").read()


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each site's edit spans that overlap or are at most the session gap apart."""
    site_window = Window.partitionBy("site_id").orderBy(
        "session_start", "last_update_id"
    )
    max_previous_end = F.max(unix_micros("session_end")).over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "is_break", unix_micros("session_start") - max_previous_end > SESSION_GAP_MICROS
    )
    return _aggregate_spans(flagged_spans, count_if("is_break").over(site_window))


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.withColumn("group", group_key)
        .groupBy("site_id", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("updates").alias("updates"),
            F.max(struct("session_end", "last_update_id"))["last_update_id"].alias(
                "last_update_id"
            ),
        )
        .drop("group")
    )


@job
def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each site's edits and store the sessions, so that consumers refresh once per session."""
    return EditSessions(spark).catch_up(UPDATES.stream(spark, data_dir))
