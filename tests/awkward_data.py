"""Small synthetic versions of all raw datasets, in which nearly every row is an edge case.

Covers duplicate rows, reused and oversized IDs, nulls at every nesting level, boundary values for every rule,
sites at the poles and on the antimeridian, and skew: one point, operator, postcode and edited site each
account for a third of the rows.
"""

import random
from datetime import timedelta
from pathlib import Path

from plugatlas.sources import datasets
from tests.made_up import (
    add_parquet_file,
    as_json,
    box,
    edit,
    landed,
    month,
    make_response,
    make_zone,
)

POWER_VALUES = [
    None,
    -1,
    0,
    1.005,
    2,
    2.004,
    2.005,
    3,
    6,
    6.6,
    7,
    22,
    43,
    45,
    49,
    49.994,
    49.995,
    50,
    100,
    100.5,
    101,
]
POWER_VALUES += [150, 150.01, 350, 350.01, 7400, 99999.994, 99999.995, 1e300]
TIMESTAMP_STRINGS = [
    None,
    "",
    "soon",
    "2021-06-01",
    "2021-02-29T00:00:00Z",
    "2021-06-01T24:00:00Z",
    "2021-06-01T00:00:00Z\n",
]
TIMESTAMP_STRINGS += [
    "2021-06-01T00:00:00.5Z",
    "2021-06-01T00:00:00+02:00",
    "2021-6-1T00:00:00Z",
    "1970-01-01T00:00:00Z",
]
TIMESTAMP_STRINGS += 4 * [
    "2021-03-14T02:30:00Z",
    "2021-03-14T07:30:00Z",
    "2021-11-07T06:30:00Z",
    "2022-12-31T23:59:59Z",
]
TIMESTAMP_STRINGS += 4 * [
    "2020-02-29T23:59:59Z",
    "2023-01-01T00:00:00Z",
    "2023-07-31T23:30:00Z",
]
CURRENTS = [
    None,
    "AC (Single-Phase)",
    "AC (Three-Phase)",
    "DC",
    "DC",
    "ac (x)",
    "AC (a) or AC (b) too",
    "",
]
EDGE_CASE_POINTS = [
    (None, None),
    (40, None),
    (0, 0),
    (0, 5),
    (95, 10),
    (10, 999),
    (40.5, 100.5),
    (-100.5, 40.5),
]
EDGE_CASE_POINTS += [
    (-85.5, 35.5),
    (30, -110),
    (45, -100),
    (35, -90),
    (38, -104),
    (90, 0),
    (90, 120),
    (52, 180),
    (52, -180),
]

ZONES = [
    make_zone("America/Denver", box(-110, 30, -100, 45), box(-106, 36, -104, 38)),
    make_zone("America/Denver", box(-110, 30, -100, 45), box(-106, 36, -104, 38)),
    make_zone(
        "America/Chicago", [(-100, 30), (-80, 30), (-80, 45), (-90, 35), (-100, 45)]
    ),
    make_zone("America/Boise", box(-102, 39, -99, 40.0005)),
    make_zone("America/Adak", box(170, 50, 180, 54)),
    make_zone("Nowhere/Land", box(-180, 50, -170, 54)),
]
STATES = [("AA", "Alpha"), ("BB", "Beta"), ("CC", "Beta"), ("DD", "Bb")]

# Deliberately malformed payloads.
INVALID_PAYLOADS = [
    None,
    "",
    "[",
    '[{"ID": 1}',
    "not json",
    '{"error": "later"}',
    '[{"ID": 1}, 2]',
    "[null]",
    "[] []",
    "7",
]


def write_edge_case_datasets(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    site_ids = [*range(-2, 400), 2**31 - 1, 2**31, 5_000_000_000]
    snapshot = [_random_site(rng, site_id) for site_id in site_ids]
    for part in range(2):
        add_parquet_file(
            folder, datasets.SNAPSHOT, snapshot[part::2] + rng.sample(snapshot, 10)
        )
    add_parquet_file(
        folder,
        datasets.HISTORY,
        _with_duplicates(rng, _random_history(rng, snapshot[:60])),
    )
    add_parquet_file(
        folder,
        datasets.UPDATES,
        _with_duplicates(
            rng, [_random_edit(rng, update_id) for update_id in range(300)]
        ),
    )
    add_parquet_file(folder, datasets.LANDING_FILES, _random_files(rng, snapshot))
    add_parquet_file(folder, datasets.API_RESPONSES, _random_responses(rng, snapshot))
    add_parquet_file(folder, datasets.ZONES, ZONES)
    state_rows = [
        {"state_code": code, "state_name": name, "country_code": "US"}
        for code, name in STATES
    ]
    add_parquet_file(folder, datasets.STATES, state_rows)


def write_empty_datasets(folder: Path) -> None:
    for dataset in vars(datasets).values():
        if isinstance(dataset, datasets.Dataset):
            add_parquet_file(folder, dataset, [])


def _value_or_none(rng: random.Random, value, keep_probability: float = 0.9):
    return value if rng.random() < keep_probability else None


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_point(rng: random.Random) -> tuple:
    antimeridian_longitude = (rng.uniform(179.995, 180.005) + 180) % 360 - 180
    return rng.choice(
        [
            *4 * [(40.001, -101.001)],
            *2 * [(rng.gauss(40, 0.004), rng.gauss(-101, 0.004))],
            *3 * [(rng.uniform(28, 47), rng.uniform(-112, -78))],
            rng.choice(
                [
                    (rng.uniform(89.997, 90), rng.uniform(-180, 180)),
                    (52, antimeridian_longitude),
                ]
            ),
            (33 + 0.0004 * rng.randrange(30), -95),
            rng.choice(EDGE_CASE_POINTS),
        ]
    )


def _connection(rng: random.Random) -> dict | None:
    titles = [None, "", "b", "B", "Ä"]
    fields = {
        "id": rng.choice(
            [
                *30 * [rng.randrange(4000)],
                None,
                rng.choice([-7, 0, 12, 121, 300_000_000, 2**31]),
            ]
        ),
        "quantity": rng.choice(
            [None, None, -1, 0, 0, 1, 2, 11, _value_or_none(rng, 101, 0.1)]
        ),
        "connectiontypeid": _value_or_none(rng, rng.randrange(3)),
        "connectiontype": _value_or_none(
            rng, {"formalname": _value_or_none(rng, "STD"), "title": rng.choice(titles)}
        ),
        "currenttypeid": rng.choice([None, 10, 20, 30, 40]),
        "currenttype": _value_or_none(rng, {"title": rng.choice(CURRENTS)}),
        "voltage": rng.choice([None, 0, -5.5, 230, 400.9, 1e12]),
        "amps": rng.choice([None, 16, 32.5, 125]),
        "powerkw": rng.choice(
            POWER_VALUES if rng.random() < 0.4 else POWER_VALUES[:14]
        ),
    }
    return _value_or_none(rng, fields, 0.98)


def _random_site(rng: random.Random, site_id: int) -> dict:
    latitude, longitude = _random_point(rng)
    street = f"{rng.randrange(30)} {rng.choice(['Long Meadow', 'LONG-MEADOW', 'İnn'])} {rng.choice(['St.', 'Street'])}"
    address = {
        "addressline1": rng.choice(
            [*8 * [street], None, " ", "a!", "aaaa", "AAA", street * 40]
        ),
        "addressline2": rng.choice([None, "", "Bay 2"]),
        "town": rng.choice([None, "", " ", "\t", "Alton", "alton", "Café", "Café"]),
        "stateorprovince": rng.choice(
            [None, "", "AA", "AA", " a.a. ", "alpha", "BETA", "bb", "AA\t", "Alpah"]
        ),
        "postcode": rng.choice(
            [None, "", "000", "-1", "00501", " 501", "501-22", "90001", "K1A"]
        ),
        "latitude": latitude,
        "longitude": longitude,
        "country": _value_or_none(
            rng, {"isocode": rng.choice([None, "US", "US", "CA"])}
        ),
    }
    connections = [_connection(rng) for _ in range(rng.choice([0, 1, 1, 2, 4]))]
    if connections and connections[0] and rng.random() < 0.1:
        connections.append({**connections[0], "powerkw": 11})
    return {
        "id": site_id,
        "uuid": rng.choice([None, "", f"u-{site_id}", f"U-{site_id + 1}", "é", "É"]),
        "operatorid": rng.choice([None, 1, 1, 1, 2, 63, 64, -1, 2**40]),
        "datecreated": rng.choice(TIMESTAMP_STRINGS),
        "dateplanned": _value_or_none(rng, rng.choice(TIMESTAMP_STRINGS), 0.5),
        "addressinfo": _value_or_none(rng, address, 0.97),
        "operatorinfo": _value_or_none(
            rng, {"title": rng.choice([None, "", "Volt", "volt", "Volt ", "Ohm Inc."])}
        ),
        "connections": _value_or_none(rng, connections, 0.95),
        "generalcomments": _value_or_none(rng, 'a "quote",\ta tab\nand a break]', 0.2),
    }


def _random_history(rng: random.Random, sites: list[dict]) -> list[dict]:
    rows = []
    for record in sites:
        for month_number in range(7, 13):
            if rng.random() < 0.6:
                field = rng.choice(list(record))
                record = {**record, field: _random_site(rng, record["id"])[field]}
            if record["connections"] and rng.random() < 0.3:
                updated_connections = [
                    item and {**item, "powerkw": rng.choice(POWER_VALUES)}
                    for item in record["connections"]
                ]
                record = {**record, "connections": updated_connections}
            if rng.random() < 0.75:
                rows.append({**record, "snapshot_at": month(month_number)})
    return rows


def _random_edit(rng: random.Random, update_id: int) -> dict:
    site_id = 7 if rng.random() < 1 / 3 else rng.randrange(370, 430)
    is_deleted = rng.random() < 0.2
    record = (
        {"id": site_id}
        if is_deleted and rng.random() < 0.7
        else _random_site(rng, site_id)
    )
    edit_row = edit(
        update_id,
        30 * rng.randrange(150),
        record,
        rng.choice([-5, 0, 60, 61, 3000]),
        is_deleted,
    )
    return {
        **edit_row,
        "modified_at": edit_row["modified_at"]
        + timedelta(microseconds=rng.choice([0, 0, 1])),
    }


def _random_files(rng: random.Random, sites: list[dict]) -> list[dict]:
    files = [
        landed("c/late.JSON", "[]", 99),
        landed("d/notes.txt", None, 99),
        landed("loose.json", "[{}]"),
    ]
    snapshots = [
        ("a", 5, "1"),
        ("b", 5, '{"Deep": [[{"Er": 1.0}]]}'),
        ("c", 1, "1.5"),
        ("bb", 0, None),
    ]
    for folder, minute, extra_json in snapshots:
        payloads = [*INVALID_PAYLOADS, " [ ] "]
        if extra_json:
            payloads += [as_json(rng.choices(sites, k=15), indent=2)]
            payloads += [
                f'[{{"ID": 9, "Extra": {extra_json}, "{folder}": null}}, {{}}]'
            ]
        files += [
            landed(f"{folder}/{index}.json", payload, minute)
            for index, payload in enumerate(payloads)
        ]
    return files


def _random_responses(rng: random.Random, sites: list[dict]) -> list[dict]:
    responses = [
        (0, 200, "[]"),
        (2, 500, "[]"),
        (2, None, None),
        *((3, 200, payload) for payload in INVALID_PAYLOADS),
    ]
    responses += [
        (day, 200, as_json(rng.choices(sites, k=size)))
        for day in (1, 2)
        for size in (0, 3, 20, 21)
    ]
    return [
        make_response(index, body, day, status, rng.choice(["US", "US", "us"]))
        for index, (day, status, body) in enumerate(responses)
    ]
