"""Builders for small test inputs. All sites, addresses, operators and boundaries are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from plugatlas.schemas import SITE_JSON
from plugatlas.sources.datasets import Dataset

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
CURRENT_TITLES = {10: "AC (Single-Phase)", 20: "AC (Three-Phase)", 30: "DC"}


def make_connection(
    number,
    quantity=None,
    kw=None,
    current_type_id=None,
    connection_type="Plug A",
    **fields,
) -> dict:
    return {
        "id": number,
        "quantity": quantity,
        "powerkw": kw,
        "connectiontype": {"title": connection_type},
        "currenttypeid": current_type_id,
        "currenttype": {"title": CURRENT_TITLES.get(current_type_id)},
        **fields,
    }


def make_site(
    number,
    *connections,
    at=(None, None),
    state=None,
    street=None,
    postcode=None,
    town=None,
    **fields,
) -> dict:
    postal_address = {
        "addressline1": street,
        "town": town,
        "stateorprovince": state,
        "postcode": postcode,
    }
    address = {**postal_address, "latitude": at[0], "longitude": at[1]}
    return {
        "id": number,
        "addressinfo": address,
        "connections": list(connections),
        **fields,
    }


def edit(update_id, minute, record, delay_minutes=0, deleted=False) -> dict:
    modified = NEW_YEAR + timedelta(minutes=minute)
    received = modified + timedelta(minutes=delay_minutes)
    return {
        **record,
        "update_id": update_id,
        "modified_at": modified,
        "received_at": received,
        "is_deleted": deleted,
    }


def month(number: int) -> datetime:
    return datetime(2023, number, 1, 2, tzinfo=UTC)


def make_zone(name: str, *rings: Sequence[tuple[float, float]]) -> dict:
    return {
        "tzid": name,
        "rings": [
            [{"lon": x, "lat": y} for x, y in [*ring, ring[0]]] for ring in rings
        ],
    }


def box(west, south, east, north) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north)]


def as_json(records: Iterable[dict], indent: int | None = None) -> str:
    """Serialise site records in the registry's JSON response format."""

    def apply_schema(value, data_type):
        if isinstance(value, dict):
            return {
                field.name: apply_schema(value.get(field.name.lower()), field.dataType)
                for field in data_type
            }
        return (
            [apply_schema(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else value
        )

    return json.dumps(
        apply_schema(list(records), ArrayType(SITE_JSON)),
        indent=indent,
        ensure_ascii=False,
    )


def landed(path: str, text: str | None, minute: int = 0) -> dict:
    return {
        "file_path": path,
        "modified_at": NEW_YEAR + timedelta(minutes=minute),
        "file_text": text,
    }


def make_response(request_id, body, day=0, status=200, country="US", cap=20) -> dict:
    request_fields = {
        "run_at": NEW_YEAR + timedelta(days=day),
        "country_code": country,
        "max_results": cap,
    }
    return {
        "request_id": request_id,
        **request_fields,
        "status_code": status,
        "body": body,
    }


def make_arrow_table(dataset: Dataset, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(dataset.schema))


def make_dataframe(
    spark: SparkSession, dataset: Dataset, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(dataset, rows), dataset.schema)


def add_parquet_file(data_dir: Path, dataset: Dataset, rows: Iterable[dict]) -> None:
    """Write the rows to a new Parquet part file in the dataset's directory."""
    dataset_dir = Path(dataset.path(str(data_dir)))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(dataset, rows),
        dataset_dir / f"part-{len(list(dataset_dir.iterdir())):03d}.parquet",
    )
