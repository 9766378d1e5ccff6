"""Schema drift reporting: values in bronze for registry fields that the site record schema does not declare."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    flatten,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from plugatlas.functions.json_values import has_inferred_fields, is_inferred
from plugatlas.jobs import job
from plugatlas.plans.medallion.bronze import (
    ANY_SHARE,
    BRONZE_TABLE,
    RECORD_SCHEMA,
    load_bronze,
)
from plugatlas.schemas import normalize_field_names
from plugatlas.sources.datasets import LANDING_FILES, snapshot_time
from plugatlas.storage.tables import Table
from plugatlas.storage.warehouse import Warehouse

_FIELD_VALUES_TYPE = "array<struct<field_pointer:string,inferred_type:string,value_text:string,value_double:double>>"


def extract_unknown_values(bronze: Table) -> DataFrame:
    """Return one row per non-null scalar in or nested under an undeclared field, with its JSON Pointer.

    The result is empty unless bronze was loaded with ``keep_unknown``.
    """
    schema = StructType.fromJson(bronze.labels()[RECORD_SCHEMA])
    unknown_values = _flatten_values(struct("*"), lit(""), schema).alias("found")
    exploded = (
        bronze.read()
        .select("storage_path", "record_no", "id", unknown_values)
        .select("*", inline("found"))
    )
    return exploded.select(
        "storage_path", "record_no", "field_pointer", "id", *exploded.columns[-3:]
    )


def _find_undeclared_fields(schema: StructType) -> Iterator[tuple[str, str, DataType]]:
    """Yield the column name, JSON Pointer segment and type of each field that is or contains an undeclared field."""
    for field, name in zip(schema, normalize_field_names(schema).names):
        if is_inferred(field) or has_inferred_fields(field.dataType):
            yield name, "/" + field.name.replace("~", "~0").replace(
                "/", "~1"
            ), field.dataType


def _flatten_values(value: Column, pointer: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = _find_undeclared_fields(data_type)
        return _concat_arrays(
            [
                _flatten_values(value[name], concat(pointer, lit(segment)), field_type)
                for name, segment, field_type in fields
            ]
        )
    if isinstance(data_type, ArrayType):

        def flatten_element(element: Column, index: Column) -> Column:
            return _flatten_values(
                element, concat_ws("/", pointer, index), data_type.elementType
            )

        return coalesce(flatten(transform(value, flatten_element)), _concat_arrays([]))
    value_text, value_double = (
        (lit(None), value) if data_type == DoubleType() else (value, lit(None))
    )
    leaf_array = array(
        struct(pointer, lit(data_type.typeName()), value_text, value_double)
    ).cast(_FIELD_VALUES_TYPE)
    return when(value.isNotNull(), leaf_array).otherwise(_concat_arrays([]))


def _concat_arrays(arrays: list[Column]) -> Column:
    return concat(array().cast(_FIELD_VALUES_TYPE), *arrays)


@job
def bronze_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest landed snapshot with schema inference and return the stored values of undeclared fields."""
    warehouse = Warehouse.scratch(spark)
    files = LANDING_FILES.read(spark, data_dir)
    load_bronze(
        warehouse,
        files,
        snapshot_time(spark),
        keep_unknown=True,
        max_bad_share=ANY_SHARE,
    )
    return extract_unknown_values(warehouse.table(BRONZE_TABLE))
