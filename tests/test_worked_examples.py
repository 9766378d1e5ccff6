"""Tests for report, history and audit jobs against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plugatlas.functions.times import to_utc_date
from plugatlas.jobs import discover_jobs
from plugatlas.sources.datasets import HISTORY, SNAPSHOT, STATES, ZONES
from tests.made_up import (
    add_parquet_file,
    box,
    make_connection,
    month,
    make_site,
    make_zone,
)
from tests.support import rows

WINTER = "2021-01-01T03:00:00Z"
SUMMER = "2021-07-01T03:00:00Z"

FIRST_SITE = make_site(
    1,
    make_connection(12, 11, 7.004, 10),
    make_connection(121, None, 49.995, 30, "Plug B"),
    at=(40, -105),
    state="AA",
    town="Alton",
    operatorid=1,
    operatorinfo={"title": "volt"},
    datecreated=WINTER,
    dateplanned="2021-11-30T23:59:59Z",
)
SECOND_SITE = make_site(
    2,
    make_connection(20, 3, 22.0, 20),
    make_connection(21, -1, 400.0, 30, "Plug C"),
    at=(41, -105),
    state=" a.a. ",
    operatorid=1,
    operatorinfo={"title": "Volt"},
    datecreated=SUMMER,
    dateplanned="2022-01-01T00:00:00Z",
)
SITES = [
    FIRST_SITE,
    FIRST_SITE,
    SECOND_SITE,
    make_site(
        3,
        make_connection(None, 4),
        at=(40, 105),
        state="AA",
        operatorid=2,
        datecreated="2021-01-01",
    ),
    make_site(4, at=(-105, 40), state="Alpah"),
    make_site(
        5, make_connection(300_000_000, 1, -5.0, 30, None), at=(0, 0), state="Alpah"
    ),
    make_site(6, make_connection(60, 0), state="Alpah"),
]


def make_history_records(month_number, *records):
    return [{**record, "snapshot_at": month(month_number)} for record in records]


def make_changing_site(kw, operator_id):
    return make_site(
        1,
        make_connection(1, 2, kw),
        make_connection(1, 1, 99.0),
        state="AA",
        operatorid=operator_id,
    )


HISTORY_RECORDS = [
    *make_history_records(
        1,
        make_changing_site(7.0, 1),
        make_changing_site(7.0, 1),
        *(make_site(site_id, state="BB") for site_id in range(2, 7)),
    ),
    *make_history_records(
        2,
        make_changing_site(None, None),
        *(make_site(site_id, state="BB") for site_id in range(2, 5)),
    ),
    *make_history_records(
        3,
        make_changing_site(22.0, 2),
        *(make_site(site_id, state="BB") for site_id in range(2, 6)),
    ),
]

# Snapshot timestamps are represented by their month number.
EXPECTED = {
    "site_capacity_summary": [
        (1, 2, 12, 1, 127, 50, "Plug A|Plug B"),
        (2, 2, 3, 0, 66, 22, "Plug A"),
        (3, 1, 4, 0, None, None, "Plug A"),
        (4, 0, 0, 0, None, None, ""),
        (5, 1, 1, 0, -5, -5, ""),
        (6, 1, 0, 0, None, None, ""),
    ],
    "capacity_rollup": [
        (0, None, None, None, 6, 20, 188),
        (1, None, None, None, 6, 20, 188),
        (2, None, " a.a. ", None, 1, 3, 66),
        (2, None, "AA", None, 2, 16, 127),
        (2, None, "Alpah", None, 3, 1, -5),
        (3, None, " a.a. ", None, 1, 3, 66),
        (3, None, "AA", None, 1, 4, None),
        (3, None, "AA", "Alton", 1, 12, 127),
        (3, None, "Alpah", None, 3, 1, -5),
    ],
    "charger_count_by_clean_state": [
        (None, "DC", None, 1, 1),
        ("AA", None, "Alpha", 4, 1),
        ("AA", "AC", "Alpha", 14, 2),
        ("AA", "DC", "Alpha", 1, 1),
    ],
    "power_percentiles_by_type": [
        (None, "DC", 1, *5 * [Decimal(-5)]),
        ("Plug A", "AC", 14, 7, 7, 7, 22, 22),
        ("Plug B", "DC", 1, *5 * [50]),
    ],
    "connector_type_mix": [
        (None, None, 1, 1, 1 / 5),
        (None, "Plug A", 4, 1, 4 / 5),
        (2021, "Plug A", 14, 2, 14 / 15),
        (2021, "Plug B", 1, 1, 1 / 15),
    ],
    "network_growth_monthly": [
        (None, date(2021, 11, 1), 1, 12, 1, 12),
        (None, date(2021, 12, 1), 0, 0, 1, 12),
        (None, date(2022, 1, 1), 1, 3, 2, 15),
    ],
    "operator_scorecard": [
        (None, None, 3, 1, 0, -5, 1 / 20),
        (1, "Volt", 2, 15, 1, 193, 15 / 20),
        (2, None, 1, 4, 0, None, 4 / 20),
    ],
    "top_operators_by_state": [
        (" a.a. ", 1, 1, 3, 1, 1),
        ("AA", 1, 1, 12, 0.75, 0.625),
        ("AA", 2, 2, 4, 0.25, 0.625),
    ],
    "connector_id_audit": [
        (1, 1, 11, "1211", "collision", 2),
        (1, 2, 1, "1211", "collision", 2),
        *((3, 1, unit, None, "missing", None) for unit in range(1, 5)),
        (5, 1, 1, "3000000001", "overflow", 1),
    ],
    "sites_missing_from_reports": [
        (3, "no_usable_connection_id", "AA", None),
        (4, "no_connections", "Alpah", None),
        (6, "no_connectors", "Alpah", None),
    ],
    "site_local_times": [
        (1, "America/Denver", 1, "2020-12-31 20:00:00", -420),
        (2, "America/Denver", 7, "2021-06-30 21:00:00", -360),
        *((site_id, None, None, None, None) for site_id in range(3, 7)),
    ],
    "coordinate_repair": [
        (3, "negated", 40, -105, "America/Denver"),
        (4, "swapped", 40, -105, "America/Denver"),
        (5, "unresolved", None, None, None),
    ],
    "snapshot_diff": [
        (2, 1, "changed", "connections,operatorid"),
        (2, 5, "removed", None),
        (2, 6, "removed", None),
        (3, 1, "changed", "connections,operatorid"),
        (3, 5, "added", None),
    ],
    "snapshot_volume_check": [
        (2, "AA", 1, 1, 0, False),
        (2, "BB", 3, 5, -2 / 5, True),
        (3, "AA", 1, 1, 0, False),
        (3, "BB", 4, 3, 1 / 3, False),
    ],
    "connection_power_changes": [(1, 1, 3, 1, 7, 22, "upgrade")],
    "operator_transfers": [(1, 2, 1, 1, 3, 3, 3)],
    "site_lifecycle": [
        *((site_id, 1, 3, 3, 0, "active", None) for site_id in range(1, 5)),
        (5, 1, 3, 2, 1, "active", None),
        (6, 1, 1, 1, 0, "removed", date(2023, 2, 1)),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    add_parquet_file(data_dir, SNAPSHOT, SITES)
    add_parquet_file(data_dir, HISTORY, HISTORY_RECORDS)
    add_parquet_file(
        data_dir, ZONES, [make_zone("America/Denver", box(-110, 30, -100, 45))]
    )
    add_parquet_file(
        data_dir,
        STATES,
        [{"state_code": "AA", "state_name": "Alpha", "country_code": "US"}],
    )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, worked_dir, name):
    result_df = discover_jobs()[name](spark, worked_dir)
    month_columns = {
        column: F.month(to_utc_date(col(column)))
        for column, dtype in result_df.dtypes
        if dtype == "timestamp"
    }
    assert rows(result_df.withColumns(month_columns)) == EXPECTED[name]
