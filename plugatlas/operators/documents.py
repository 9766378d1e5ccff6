"""Validate and parse JSON documents (landed files and response bodies) expected to hold arrays of site records."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    parse_json,
    posexplode,
    schema_of_variant_agg,
    size,
    struct,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from plugatlas.functions.json_values import (
    decode_object,
    contains_only_objects,
    parse_strict_json,
    widen_schema,
)
from plugatlas.schemas import SITE_JSON
from plugatlas.session import temporary_defaults
from plugatlas.sizing import repartition_evenly

LOADABLE_STATUSES = ("ok", "empty")

RECORDS_PER_TASK = 50_000


def validate_documents(documents: DataFrame, json_text: Column) -> DataFrame:
    """Add a validation status (``verdict``) and, for loadable documents, their ``records`` as JSON strings.

    The status is one of ``unreadable``, ``malformed``, ``not_array``, ``not_records``, ``empty`` or ``ok``. Only
    non-array documents are parsed a second time, to check whether they are valid JSON.
    """
    records = col("records")
    is_json = parse_strict_json(json_text, "string").isNotNull()
    status = (
        when(json_text.isNull(), "unreadable")
        .when(records.isNull(), when(is_json, "not_array").otherwise("malformed"))
        .when(size(records) == 0, "empty")
        .when(contains_only_objects(json_text, records), "ok")
        .otherwise("not_records")
    )
    parsed = _with_column_evaluated_once(
        documents, "records", get(parse_strict_json(json_text, "array<string>"), 0)
    )
    validated = _with_column_evaluated_once(parsed, "verdict", status)
    return validated.withColumn(
        "records", when(col("verdict").isin(*LOADABLE_STATUSES), records)
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so that predicate pushdown cannot duplicate its expression."""
    return df.select("*", explode(array(expr)).alias(name))


def explode_site_records(
    documents: DataFrame, *kept: str, schema: StructType = SITE_JSON, largest: int = 0
) -> DataFrame:
    """Return one row per record with the ``kept`` columns, a 1-based ``record_no`` and the site record's columns.

    ``largest`` is the maximum record count per document. If it exceeds ``RECORDS_PER_TASK``, the records are
    repartitioned before decoding.
    """
    raw_records = documents.select(*kept, posexplode("records").alias("place", "text"))
    raw_records = (
        repartition_evenly(raw_records) if largest > RECORDS_PER_TASK else raw_records
    )
    decoded = raw_records.withColumns(
        {"record_no": col("place") + 1, "record": decode_object(col("text"), schema)}
    )
    return decoded.select(*kept, "record_no", "record.*")


def max_records_per_document() -> Column:
    """Return an aggregate expression for the maximum record count per document."""
    return zeroifnull(F.max(array_size("records")))


@contextmanager
def untyped_records(documents: DataFrame, *kept: Column) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per record: the ``kept`` columns and a variant ``value``.

    Evaluate it inside the ``with`` block. JSON allows duplicate keys, but Spark only parses them into a variant
    while ``spark.sql.variant.allowDuplicateKeys`` is enabled.
    """
    records = documents.select(*kept, explode("records").alias("value"))
    with temporary_defaults(
        documents.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        yield records.withColumn("value", parse_json("value"))


def infer_record_schema(documents: DataFrame) -> StructType:
    """Widen the site schema with every additional field found in the records, in a single pass.

    Each declared object is inferred separately, so a non-object value at its path cannot hide its nested fields.
    """
    with untyped_records(documents) as records:
        objects = records.select(
            inline(concat(*_iter_declared_objects(array("value"), "", SITE_JSON)))
        )
        schemas_by_path = dict(
            objects.groupBy("path").agg(schema_of_variant_agg("value")).collect()
        )

    def widen_type(declared_type: DataType, path: str) -> DataType:
        if isinstance(declared_type, ArrayType):
            return ArrayType(widen_type(declared_type.elementType, path))
        if path not in schemas_by_path:
            return declared_type
        fields = [
            StructField(field.name, widen_type(field.dataType, f"{path}.{field.name}"))
            for field in declared_type
        ]
        ddl = re.sub(
            "(`[^`]*`)|OBJECT<",
            lambda match: match.group(1) or "STRUCT<",
            schemas_by_path[path],
        )
        return widen_schema(StructType(fields), DataType.fromDDL(ddl))

    return widen_type(SITE_JSON, "")


def _iter_declared_objects(
    values: Column, path: str, declared_type: DataType
) -> Iterator[Column]:
    """Yield an array of (path, value) structs per declared object at or below ``path``, skipping non-object values."""
    if isinstance(declared_type, ArrayType):
        arrays = transform(
            values, lambda value: try_variant_get(value, "$", "array<variant>")
        )
        yield from _iter_declared_objects(
            flatten(array_compact(arrays)), path, declared_type.elementType
        )
    elif isinstance(declared_type, StructType):
        objects = F.filter(
            values,
            lambda value: try_variant_get(
                value, "$", "map<string,variant>"
            ).isNotNull(),
        )
        yield transform(
            objects, lambda value: struct(lit(path).alias("path"), value.alias("value"))
        )
        for field in declared_type:
            yield from _iter_declared_objects(
                _extract_variant_field(values, field.name),
                f"{path}.{field.name}",
                field.dataType,
            )


def _extract_variant_field(values: Column, key: str) -> Column:
    return transform(
        values, lambda value: try_variant_get(value, f"$.{key}", "variant")
    )
