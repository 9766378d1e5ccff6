"""Shared utilities for the imputation models: a time-based train/test split and a lookup-table model.

A lookup model is a table of group statistics, trained with one aggregation and applied with joins. It needs
no iterative fitting, handles nulls natively and can be stored and inspected like any other table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, when, year

from plugatlas.functions.times import parse_registry_date
from plugatlas.sizing import broadcast_if_small
from plugatlas.storage.tables import Table

# Models are trained on sites created before this year and tested on all others.
FIRST_TEST_YEAR = 2023


def is_training_site(first_test_year: int = FIRST_TEST_YEAR) -> Column:
    """Return whether a site record has a valid creation date before the test period."""
    return coalesce(
        year(parse_registry_date(col("datecreated"))) < first_test_year, lit(False)
    )


def role(label: Column) -> Column:
    """Return ``impute`` if the label is null, otherwise ``train`` or ``test`` based on the ``is_training`` column."""
    return (
        when(label.isNull(), "impute")
        .when(col("is_training"), "train")
        .otherwise("test")
    )


@dataclass(frozen=True)
class LookupModel:
    """Table-backed model that stores one ``estimate`` per group, across several groupings.

    Each grouping is a list of SQL expressions; an empty list defines a single global group. Null is treated
    as a regular grouping value.
    """

    table: Table
    groupings: Sequence[Sequence[str]]

    def training_rows(self, examples: DataFrame) -> DataFrame:
        """Explode each ``train`` row into one row per grouping, adding the ``grouping`` index and group ``key``."""
        keys = posexplode(array(*self._keys())).alias("grouping", "key")
        return examples.filter(col("role") == "train").select("*", keys)

    def store(self, estimates: DataFrame) -> None:
        self.table.replace(estimates.select("key", "estimate"))

    def look_up(self, examples: DataFrame) -> DataFrame:
        """Add an ``estimates`` array with one element per grouping, null where the model has no matching group."""
        lookup = self.table.read()
        hinted_lookup = broadcast_if_small(lookup, self.table.version().base_rows)
        estimate_columns = [f"estimate_{i}" for i in range(len(self.groupings))]
        joined = examples
        for name, grouping, key in zip(estimate_columns, self.groupings, self._keys()):
            if grouping:
                joined = joined.join(
                    hinted_lookup.toDF("key", name), key == col("key"), "left"
                ).drop("key")
            else:
                joined = joined.withColumn(
                    name, lookup.filter(col("key") == key).select("estimate").scalar()
                )
        return joined.select(
            *examples.columns, array(*estimate_columns).alias("estimates")
        )

    def _keys(self) -> list[Column]:
        # xxhash64 skips nulls, so hash a null flag with each value to keep (null, x) distinct from (x, null).
        hash_args = (
            "".join(f", isnull({expr}), {expr}" for expr in grouping)
            for grouping in self.groupings
        )
        return [F.expr(f"xxhash64({i}{args})") for i, args in enumerate(hash_args)]
