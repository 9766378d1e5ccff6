"""Standardize free-text state values against the state reference table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct

from plugatlas.functions.addresses import ascii_upper, normalize_state


def with_official_state(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add the ``state_code`` and ``state_name`` matching each row's ``state``, or nulls if there is no match.

    Code matches take precedence over name matches and ties go to the lowest code, so the join never
    duplicates rows.
    """
    match_keys = posexplode(
        array(ascii_upper(col("state_code")), ascii_upper(col("state_name")))
    )
    state_lookup = (
        states.select(
            "state_code", "state_name", match_keys.alias("precedence", "spelling")
        )
        .groupBy("spelling")
        .agg(F.min(struct("precedence", "state_code", "state_name")).alias("best"))
        .select("spelling", "best.state_code", "best.state_name")
    )
    return df.join(
        state_lookup, normalize_state(col("state")) == col("spelling"), "left"
    ).drop("spelling")
