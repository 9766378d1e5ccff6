"""Impute a connection's power rating from similar connections."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    ln,
    percentile_approx,
    when,
)

from plugatlas.functions.equipment import derive_power_kw
from plugatlas.jobs import job
from plugatlas.operators.records import distinct_connections
from plugatlas.plans.models.learning import LookupModel, is_training_site, role
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.scratch import materialize, materialize_with_metrics
from plugatlas.storage.tables import Table
from plugatlas.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Values above MAX_KW are assumed to have been entered in watts. Without training data, predictions fall back
# to DEFAULT_KW, the rating of a typical wall box.
MAX_KW, DEFAULT_KW = 1000.0, 7.2

# Minimum number of training rows required to use a group's median. The global group is exempt.
MIN_SUPPORT = 3

_RATING_GROUPINGS = (
    ("connectiontypeid", "currenttypeid", "voltage", "amps"),
    ("connectiontypeid", "voltage", "amps"),
)
_TYPE_GROUPINGS = (
    ("connectiontypeid", "currenttypeid"),
    ("connectiontypeid",),
    ("currenttypeid",),
    (),
)


def build_power_examples(records: DataFrame) -> DataFrame:
    """Return each connection's features, ``known_kw`` label (null if implausible) and ``role``."""
    fields = [
        "connectiontypeid",
        "currenttypeid",
        "phase",
        "voltage",
        "amps",
        "powerkw",
    ]
    label = _null_if_implausible(col("powerkw"))
    connections = distinct_connections(records, fields, is_training=is_training_site())
    return connections.withColumns({"known_kw": label, "role": role(label)}).drop(
        "powerkw", "is_training"
    )


def _null_if_implausible(kw: Column) -> Column:
    return when((kw > 0) & (kw <= MAX_KW), kw)


class PowerModel:
    """Predicts power as the median of the most specific matching group in the training data.

    Equipment is standardized, so connection type, current type, voltage and amps largely determine the power.
    For unseen ratings, voltage times current is a better estimate than the median of a broader group.
    """

    def __init__(self, table: Table):
        self._model = LookupModel(table, [*_RATING_GROUPINGS, *_TYPE_GROUPINGS])

    def train(self, examples: DataFrame) -> None:
        grouped = self._model.training_rows(examples).groupBy("grouping", "key")
        medians = grouped.agg(
            percentile_approx("known_kw", 0.5).alias("estimate"),
            count("*").alias("support"),
        )
        is_global_group = col("grouping") == len(self._model.groupings) - 1
        self._model.store(
            medians.filter((col("support") >= MIN_SUPPORT) | is_global_group)
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        medians = [col("estimates")[i] for i in range(len(self._model.groupings))]
        candidates = [
            *medians[: len(_RATING_GROUPINGS)],
            _null_if_implausible(derive_power_kw()),
            *medians[len(_RATING_GROUPINGS) :],
        ]
        prediction = coalesce(*candidates, lit(DEFAULT_KW)).alias("predicted_kw")
        return self._model.look_up(examples).select(
            "site_id", "connection_no", "role", "known_kw", prediction
        )


@job
def power_kw_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the power model, predict every connection's power and log the error on test rows."""
    examples = materialize(build_power_examples(SNAPSHOT.read(spark, data_dir)))
    model = PowerModel(Warehouse.scratch(spark).table("power_model"))
    model.train(examples)
    error = when(col("role") == "test", F.abs(ln("predicted_kw") - ln("known_kw")))
    predictions, metrics = materialize_with_metrics(
        model.predict(examples), error=avg(error), size=count(error)
    )
    log.info(
        "Power model: mean absolute log error %s on %d test connections",
        metrics["error"],
        metrics["size"],
    )
    return predictions
