"""Impute a site's state from the states of nearby sites."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, struct, when

from plugatlas.jobs import job
from plugatlas.operators.records import distinct_sites_with_coordinates
from plugatlas.operators.states import with_official_state
from plugatlas.plans.models.learning import LookupModel, is_training_site, role
from plugatlas.sources.datasets import SNAPSHOT, STATES
from plugatlas.storage.scratch import materialize, materialize_with_metrics
from plugatlas.storage.tables import Table
from plugatlas.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Grid resolutions in cells per degree, from fine to coarse. The grids are deliberately not nested, so a state
# border that one grid resolves poorly is unlikely to be split the same way by the next.
GRID_RESOLUTIONS = (23, 9, 4.3, 2.3, 1.3, 0.7, 0.3, 0.07)


def build_state_examples(records: DataFrame, states: DataFrame) -> DataFrame:
    """Return each site with coordinates, its ``known_state`` label (null if no official state matches) and ``role``."""
    sites = with_official_state(
        distinct_sites_with_coordinates(
            records, "state", is_training=is_training_site()
        ),
        states,
    )
    label = col("state_code")
    return sites.select(
        "site_id",
        "latitude",
        "longitude",
        role(label).alias("role"),
        label.alias("known_state"),
    )


class StateModel:
    """Predicts the most frequent state in the finest grid cell that contains the point and has training data."""

    def __init__(self, table: Table):
        cell_groupings = [
            (f"floor(latitude * {resolution}D)", f"floor(longitude * {resolution}D)")
            for resolution in GRID_RESOLUTIONS
        ]
        self._model = LookupModel(table, [*cell_groupings, ()])

    def train(self, examples: DataFrame) -> None:
        state_counts = (
            self._model.training_rows(examples).groupBy("key", "known_state").count()
        )
        most_frequent_state = F.min(struct(-col("count"), "known_state"))["known_state"]
        self._model.store(
            state_counts.groupBy("key").agg(most_frequent_state.alias("estimate"))
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        prediction = coalesce(
            *(col("estimates")[i] for i in range(len(self._model.groupings)))
        )
        return self._model.look_up(examples).select(
            "site_id", "role", "known_state", prediction.alias("predicted_state")
        )


@job
def missing_state_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the state of every site with coordinates, and log the accuracy on test sites."""
    examples = materialize(
        build_state_examples(
            SNAPSHOT.read(spark, data_dir), STATES.read(spark, data_dir)
        )
    )
    model = StateModel(Warehouse.scratch(spark).table("state_model"))
    model.train(examples)
    is_correct = when(
        col("role") == "test",
        col("predicted_state").eqNullSafe(col("known_state")).cast("int"),
    )
    predictions, metrics = materialize_with_metrics(
        model.predict(examples), accuracy=avg(is_correct), size=count(is_correct)
    )
    log.info(
        "State model: accuracy %s on %d test sites",
        metrics["accuracy"],
        metrics["size"],
    )
    return predictions
