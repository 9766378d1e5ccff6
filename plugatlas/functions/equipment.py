"""Column expressions for connector counts and power ratings of charging equipment.

The ``site_`` functions operate on a site record. They reference individual nested fields of ``connections``, so
Parquet scans can prune the rest, and they require no explode or shuffle.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    nvl2,
    regexp_replace,
    sort_array,
    transform,
    when,
    zeroifnull,
    zip_with,
)

KW_TYPE = "decimal(7,2)"
TOTAL_KW_TYPE = "decimal(28,2)"
FAST_CHARGING_THRESHOLD_KW = 50

# The registry's current-type codes and the pattern matching its AC titles.
SINGLE_PHASE_AC = 10
THREE_PHASE_AC = 20
DIRECT_CURRENT = 30
POWER_TYPE_BY_CODE = {SINGLE_PHASE_AC: "AC", THREE_PHASE_AC: "AC", DIRECT_CURRENT: "DC"}
AC_TITLE_PATTERN = r"AC \(.*\)"

# Charging-speed bands as (condition, label) pairs. The first match wins. Gaps between bands are
# intentional and map to null.
SPEED_BANDS = (
    ("power_kw IS NULL", "Unknown Power"),
    ("power_kw BETWEEN 0 AND 2", "Ultra Low Power"),
    ("power_kw BETWEEN 3 AND 6", "Low Power"),
    ("power_kw BETWEEN 7 AND 43 AND power_type = 'AC'", "Slow"),
    ("power_kw <= 49 AND power_type = 'DC'", "Slow"),
    ("power_kw BETWEEN 50 AND 100", "Fast"),
    ("power_kw BETWEEN 101 AND 150", "Rapid (Ultra Fast)"),
    ("power_kw > 150 AND power_kw <= 350", "Ultra Rapid (High Power)"),
    ("power_kw > 350", "Ultra Rapid+"),
)
SPEED_BAND_SQL = (
    "CASE "
    + " ".join(f"WHEN {rule} THEN '{label}'" for rule, label in SPEED_BANDS)
    + " END"
)


def charging_speed() -> Column:
    """Derive the speed band from the ``power_kw`` and ``power_type`` columns."""
    return expr(SPEED_BAND_SQL)


def connector_count(quantity: Column) -> Column:
    """Return a connection's connector count, treating a null quantity as 1 and a negative quantity as 0."""
    return greatest(coalesce(quantity, lit(1)), lit(0))


def rated_kw(power: Column) -> Column:
    """Round power to two decimal places, half away from zero. Return null on overflow or non-numeric input."""
    return power.try_cast(KW_TYPE)


def power_type(current_title: Column) -> Column:
    """Strip the AC phase suffix from a current-type title."""
    return regexp_replace(current_title, AC_TITLE_PATTERN, "AC")


def phase_count(current_type_id: Column) -> Column:
    """Return 3 for three-phase AC and 1 otherwise, including for unknown codes."""
    return when(current_type_id == THREE_PHASE_AC, 3).otherwise(1)


def try_cast_int(value: Column) -> Column:
    """Cast to the 32-bit integer type used in the silver tables, returning null if the cast fails."""
    return value.try_cast("int")


def format_connector_id(connection_id: Column, unit_no: Column) -> Column:
    """Concatenate the connection id and unit number. Not a unique key: (12, 11) collides with (121, 1)."""
    return concat(connection_id.cast("string"), unit_no.cast("string"))


def count_connectors_with_id(evse_id: Column, num_connectors: Column) -> Column:
    """Count a connection's connectors whose id fits in 32 bits, summing over each unit-number digit length."""
    magnitude = F.abs(evse_id.cast("double"))
    limit = when(evse_id < 0, 2.0**31).otherwise(2.0**31 - 1)
    count = lit(0)
    for num_digits in range(1, 11):
        max_unit_no = least(
            num_connectors, lit(10**num_digits - 1), limit - magnitude * 10**num_digits
        )
        count += greatest(max_unit_no - 10 ** (num_digits - 1) + 1, lit(0))
    return nvl2(evse_id, count, lit(0)).cast("bigint")


def is_positive(value: Column) -> Column:
    """Check whether a floating-point value is finite and greater than zero."""
    return (value > 0) & (value < float("inf"))


def derive_power_kw() -> Column:
    """Compute kW from ``voltage``, ``amps`` and ``phase``; null unless voltage and amps are finite and positive."""
    voltage, amps = col("voltage"), col("amps")
    phase_factor = when(col("phase") == 3, math.sqrt(3)).otherwise(1.0)
    return when(
        is_positive(voltage) & is_positive(amps), voltage * amps / 1000 * phase_factor
    )


def site_evse_count() -> Column:
    """Return the size of a site's ``connections`` array, or null if the array is null."""
    return array_size("connections.id")


def site_connector_count() -> Column:
    """Count all connectors at a site."""
    return _sum_counts(transform("connections.quantity", connector_count))


def site_fast_connector_count() -> Column:
    """Count a site's connectors rated at or above the fast-charging threshold."""
    return _sum_counts(
        _map_connections(
            lambda count, kw: when(kw >= FAST_CHARGING_THRESHOLD_KW, count).otherwise(0)
        )
    )


def site_rated_connector_count() -> Column:
    """Count a site's connectors that have a known power rating."""
    return _sum_counts(
        _map_connections(lambda count, kw: when(kw.isNotNull(), count).otherwise(0))
    )


def site_total_kw() -> Column:
    """Return a site's total installed power, or null if no connector has a known power rating."""
    connection_kw = array_compact(
        _map_connections(lambda count, kw: when(count > 0, count * kw))
    )
    null_total = lit(None).cast(TOTAL_KW_TYPE)
    return aggregate(
        connection_kw,
        null_total,
        lambda acc, kw: (zeroifnull(acc) + kw).cast(TOTAL_KW_TYPE),
    )


def site_max_kw() -> Column:
    """Return the maximum power rating among a site's connectors."""
    return array_max(_map_connections(lambda count, kw: when(count > 0, kw)))


def site_connector_types() -> Column:
    """Return a sorted array of a site's distinct connector-type titles."""
    titles = zip_with(
        "connections.quantity",
        "connections.connectiontype.title",
        lambda quantity, title: when(connector_count(quantity) > 0, title),
    )
    return sort_array(array_distinct(array_compact(titles)))


def _map_connections(func: Callable[[Column, Column], Column]) -> Column:
    return zip_with(
        "connections.quantity",
        "connections.powerkw",
        lambda quantity, power: func(connector_count(quantity), rated_kw(power)),
    )


def _sum_counts(counts: Column) -> Column:
    zero = lit(0).cast("bigint")
    return coalesce(aggregate(counts, zero, lambda acc, count: acc + count), zero)
