"""Classify connections as AC or DC from their connection type and electrical ratings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, exp, ln, when, zeroifnull

from plugatlas.jobs import job
from plugatlas.operators.records import distinct_connections
from plugatlas.plans.models.learning import LookupModel, is_training_site, role
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.scratch import materialize, materialize_with_metrics
from plugatlas.storage.tables import Table
from plugatlas.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CURRENT_TYPES = ("AC", "DC")

# Bin the ratings on a log scale, with two bins per doubling.
_VOLTAGE, _AMPS, _POWER = (
    f"rint(2 * log2({rating}))" for rating in ("voltage", "amps", "powerkw")
)
_FEATURE_GROUPS = (
    ("connectiontypeid",),
    (_POWER,),
    (_VOLTAGE, _AMPS),
    ("connectiontypeid", _POWER),
    ("connectiontypeid", _VOLTAGE, _AMPS),
)

# Each feature appears in several groups, so an unweighted sum of their estimates would be overconfident.
_FEATURE_WEIGHT = 0.3


def build_current_type_examples(records: DataFrame) -> DataFrame:
    """Return each connection's features, ``known_type`` label (null unless AC or DC) and ``role``."""
    fields = ["connectiontypeid", "voltage", "amps", "powerkw", "power_type"]
    label = when(col("power_type").isin(*CURRENT_TYPES), col("power_type"))
    connections = distinct_connections(records, fields, is_training=is_training_site())
    return connections.withColumns({"known_type": label, "role": role(label)}).drop(
        "power_type", "is_training"
    )


class CurrentTypeModel:
    """Naive Bayes classifier with uniform priors, to avoid bias against the minority class, DC."""

    def __init__(self, table: Table):
        self._model = LookupModel(table, _FEATURE_GROUPS)

    def train(self, examples: DataFrame) -> None:
        """Compute and store the DC-to-AC log-likelihood ratio for each value of each feature group."""
        count_exprs = [
            count_if(col("known_type") == label).alias(label) for label in CURRENT_TYPES
        ]
        class_totals = examples.filter(col("role") == "train").agg(*count_exprs).first()
        smoothing = 1 / max(sum(class_totals), 1)
        ac_likelihood, dc_likelihood = (
            col(label) / max(class_totals[label], 1) + smoothing
            for label in CURRENT_TYPES
        )
        group_counts = (
            self._model.training_rows(examples).groupBy("key").agg(*count_exprs)
        )
        self._model.store(
            group_counts.withColumn("estimate", ln(dc_likelihood / ac_likelihood))
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        log_odds = _FEATURE_WEIGHT * sum(
            zeroifnull(col("estimates")[i]) for i in range(len(_FEATURE_GROUPS))
        )
        return (
            self._model.look_up(examples)
            .withColumn("dc_probability", 1 / (1 + exp(-log_odds)))
            .withColumn(
                "predicted_type",
                when(col("dc_probability") >= 0.5, "DC").otherwise("AC"),
            )
            .select(
                "site_id",
                "connection_no",
                "role",
                "known_type",
                "dc_probability",
                "predicted_type",
            )
        )


@job
def power_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the AC/DC model, classify every connection and log the test accuracy per type."""
    examples = materialize(build_current_type_examples(SNAPSHOT.read(spark, data_dir)))
    model = CurrentTypeModel(Warehouse.scratch(spark).table("current_type_model"))
    model.train(examples)
    is_correct = when(
        col("role") == "test", (col("predicted_type") == col("known_type")).cast("int")
    )
    accuracy_exprs = {
        label: avg(when(col("known_type") == label, is_correct))
        for label in CURRENT_TYPES
    }
    predictions, accuracy = materialize_with_metrics(
        model.predict(examples), **accuracy_exprs
    )
    log.info("Current type model: test accuracy per type %s", accuracy)
    return predictions
