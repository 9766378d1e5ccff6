"""Daily connector counts per state and power type, updated incrementally from site changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit

from plugatlas.functions.times import to_utc_date
from plugatlas.jobs import job
from plugatlas.operators.edits import SiteStates, to_signed_deltas
from plugatlas.operators.records import (
    connection_list,
    distinct_connections,
    explode_connections,
    site_columns,
)
from plugatlas.sources.datasets import SNAPSHOT, UPDATES
from plugatlas.storage.scratch import materialize, temporary_checkpoints
from plugatlas.storage.warehouse import Warehouse

GROUP_COLUMNS = ("state", "power_type")

_SITE_STATE_FIELDS = ("connectors", "power_type")


class DailyStateCounts:
    """Maintains connector counts as of each date that received updates, and the underlying site states.

    The counts are committed first. The site states are committed second, labelled with the version and date
    of the matching counts, and the next incremental run resumes from those labels. A run that fails between
    the two writes can therefore be retried safely.
    """

    def __init__(self, warehouse: Warehouse):
        payload = site_columns(
            "state", connection_list=connection_list(_SITE_STATE_FIELDS)
        )
        self._sites = SiteStates(warehouse.table("state_count_sites"), payload)
        self._opening = warehouse.table("state_counts_opening")
        self._counts = warehouse.table("state_counts")
        self._counted_edits = warehouse.table("state_count_edits")

    def start(self, records: DataFrame) -> None:
        grouped = distinct_connections(records, _SITE_STATE_FIELDS, "state").groupBy(
            *GROUP_COLUMNS
        )
        self._opening.replace(grouped.agg(F.sum("connectors").alias("connectors")))
        empty_df = self._opening.read().limit(0)
        version = self._counts.replace(
            empty_df.select(lit(None).cast("date").alias("as_of_date"), "*")
        )
        self._counted_edits.replace(
            empty_df.select(lit(None).cast("bigint").alias("update_id"))
        )
        self._sites.start(records, counts_version=version.number, through=None)

    @temporary_checkpoints()
    def extend(self, updates: DataFrame) -> None:
        """Apply all updates received on or after the watermark (the last stored date) in a single pass.

        Replayed updates from earlier dates are ignored. An unprocessed update from an earlier date would
        change finalized counts, so it raises ``ValueError``.
        """
        labels = self._sites.table.labels()
        received_date = to_utc_date(col("received_at"))
        base_counts = self._opening.read()
        if labels["through"]:
            watermark = date.fromisoformat(labels["through"])
            late_updates = updates.filter(received_date < watermark).join(
                self._counted_edits.read(), "update_id", "left_anti"
            )
            if late_count := late_updates.count():
                raise ValueError(
                    f"{late_count} new edits were received before {watermark}; start again to count them"
                )
            updates = updates.filter(received_date >= watermark)
            base_counts = self._counts.read(labels["counts_version"]).filter(
                col("as_of_date") == watermark
            )
        dates = sorted(
            day for (day,) in updates.select(received_date).distinct().collect()
        )
        if not dates:
            return
        changes = materialize(self._sites.changes(updates, received_date))
        deltas = explode_connections(to_signed_deltas(changes)).select(
            col("period").alias("as_of_date"),
            *GROUP_COLUMNS,
            (col("sign") * col("connectors")).alias("connectors"),
        )
        deltas = deltas.unionByName(base_counts.withColumn("as_of_date", lit(dates[0])))
        version = self._counts.merge(_running_totals(deltas, dates), ["as_of_date"])
        self._counted_edits.merge(updates.select("update_id").distinct(), ["update_id"])
        self._sites.apply(
            changes, counts_version=version.number, through=dates[-1].isoformat()
        )

    def read(self) -> DataFrame:
        return self._counts.read().filter(col("connectors") > 0)


def _running_totals(deltas: DataFrame, dates: list[date]) -> DataFrame:
    """Compute each group's running total per date, forward-filling the dates on which it has no deltas."""
    window = Window.partitionBy(*GROUP_COLUMNS).orderBy("as_of_date")
    totals = deltas.groupBy("as_of_date", *GROUP_COLUMNS).agg(
        F.sum(F.sum("connectors")).over(window).alias("connectors"),
        coalesce(lead("as_of_date").over(window), lit(date.max)).alias("until"),
    )
    effective_dates = F.filter(
        lit(dates), lambda day: (day >= col("as_of_date")) & (day < col("until"))
    )
    return totals.select(
        explode(effective_dates).alias("as_of_date"), *GROUP_COLUMNS, "connectors"
    )


@job
def state_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize connector counts per state and power type from the snapshot, then apply each day's updates."""
    counts = DailyStateCounts(Warehouse.scratch(spark))
    counts.start(SNAPSHOT.read(spark, data_dir))
    counts.extend(UPDATES.read(spark, data_dir))
    return counts.read()
