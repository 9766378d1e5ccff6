"""Schemas for the registry's site record and the raw datasets."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()

# Reserved for the columns the bronze layer adds; undeclared JSON keys must not collide with them.
_LINEAGE_COLUMNS = (
    "created_timestamp",
    "file_path",
    "record_no",
    "storage_path",
    "source_name",
    "ingest_timestamp",
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def normalize_field_names(data_type: DataType) -> DataType:
    """Recursively lowercase field names, appending underscores to empty, duplicate or reserved names."""
    if isinstance(data_type, ArrayType):
        return ArrayType(normalize_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    schema = StructType()
    for field in data_type:
        name = field.name.lower()
        while not name or name in schema.names or name in _LINEAGE_COLUMNS:
            name += "_"
        schema.add(name, normalize_field_names(field.dataType))
    return schema


# A site record as returned by the registry. Field names match its case-sensitive JSON keys.
SITE_JSON = _struct(
    ID=LONG,
    UUID=TEXT,
    OperatorID=LONG,
    DateCreated=TEXT,
    DatePlanned=TEXT,
    AddressInfo=_struct(
        AddressLine1=TEXT,
        AddressLine2=TEXT,
        Town=TEXT,
        StateOrProvince=TEXT,
        Postcode=TEXT,
        Latitude=DOUBLE,
        Longitude=DOUBLE,
        Country=_struct(ISOCode=TEXT),
    ),
    OperatorInfo=_struct(Title=TEXT),
    Connections=ArrayType(
        _struct(
            ID=LONG,
            Quantity=LONG,
            ConnectionTypeID=LONG,
            ConnectionType=_struct(FormalName=TEXT, Title=TEXT),
            CurrentTypeID=LONG,
            CurrentType=_struct(Title=TEXT),
            Voltage=DOUBLE,
            Amps=DOUBLE,
            PowerKW=DOUBLE,
        )
    ),
    GeneralComments=TEXT,
)

# The same schema with field names normalised for use as table columns.
SITE_RECORD = normalize_field_names(SITE_JSON)

SITE_HISTORY = StructType([*_struct(snapshot_at=TIME), *SITE_RECORD])

SITE_UPDATE = StructType(
    [
        *_struct(
            update_id=LONG, modified_at=TIME, received_at=TIME, is_deleted=BooleanType()
        ),
        *SITE_RECORD,
    ]
)

LANDING_FILE = _struct(file_path=TEXT, modified_at=TIME, file_text=TEXT)

API_RESPONSE = _struct(
    request_id=LONG,
    run_at=TIME,
    country_code=TEXT,
    max_results=IntegerType(),
    status_code=IntegerType(),
    body=TEXT,
)

ZONE_POLYGON = _struct(
    tzid=TEXT, rings=ArrayType(ArrayType(_struct(lon=DOUBLE, lat=DOUBLE)))
)

STATE_NAME = _struct(state_code=TEXT, state_name=TEXT, country_code=TEXT)
