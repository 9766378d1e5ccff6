"""Parse JSON strings into typed columns with stricter validation than Spark's built-in parser."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from plugatlas.schemas import normalize_field_names

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse exactly one ``string`` or ``array<string>`` JSON value into a single-element array, or return null.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the text is wrapped in an
    array with its own hash appended as a sentinel. The input is a single value if the sentinel is second and last.
    """
    sentinel = concat(lit("["), xxhash64(text).cast("string"), lit("]"))
    wrapped_json = concat(lit("["), text, lit(","), sentinel, lit("]"))

    def validate_and_unwrap(parts: Column) -> Column:
        return when(
            (size(parts) == 2) & (get(parts, 1).cast("string") == sentinel),
            F.slice(parts, 1, 1),
        )

    return _bind_once(
        from_json(wrapped_json, f"array<{data_type}>", _STRICT_JSON_OPTIONS),
        validate_and_unwrap,
    )


def contains_only_objects(text: Column, elements: Column) -> Column:
    """Check whether all ``elements`` of a JSON array, parsed as strings, were objects in the source ``text``.

    Once parsed, a string starting with a brace is indistinguishable from an object. The text is reparsed only
    if it may contain such a string.
    """
    has_ambiguous_string = text.contains('"{') | text.contains('"\\u007')
    num_objects = size(array_compact(from_json(text, "array<struct<>>")))
    return forall(elements, lambda item: item.startswith("{")) & (
        ~has_ambiguous_string | (num_objects == size(elements))
    )


def decode_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct with lowercase field names. Values of the wrong type become null.

    Spark would store an object, array or boolean in a string field as raw JSON, so declared fields are parsed
    from a copy with the keys of those values blanked out. That replacement is not path-aware, so inferred
    fields are parsed from the original. Numbers in string fields are coerced to strings.
    """
    string_key_pattern = "|".join(sorted(map(re.escape, _get_string_keys(schema))))
    cleaned = regexp_replace(
        text, rf'"(?:{string_key_pattern})"\s*:\s*(?=[{{\[tf])', '"":'
    )
    if not has_inferred_fields(schema):
        return _parse_object(cleaned, schema)
    schema = _to_storable_type(schema)
    parsed_pair = array(_parse_object(cleaned, schema), _parse_object(text, schema))
    return _bind_once(
        parsed_pair, lambda parsed: _merge_inferred_fields(parsed[0], parsed[1], schema)
    )


def _merge_inferred_fields(
    declared: Column, original: Column, data_type: DataType
) -> Column:
    """Merge two parsed values, taking inferred fields from ``original`` and all other fields from ``declared``."""
    if not has_inferred_fields(data_type):
        return declared
    if isinstance(data_type, ArrayType):
        return zip_with(
            declared,
            original,
            lambda left, right: _merge_inferred_fields(
                left, right, data_type.elementType
            ),
        )
    fields = [
        (
            original[name]
            if is_inferred(field)
            else _merge_inferred_fields(declared[name], original[name], field.dataType)
        ).alias(name)
        for field, name in zip(data_type, normalize_field_names(data_type).names)
    ]
    return when(declared.isNotNull(), struct(*fields))


def _parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object, reparsing null arrays of structs element by element.

    Spark returns null for the entire array if a single element has the wrong type.
    """

    def parse_elements(key: str, element_schema: StructType) -> Column:
        items = from_json(text, StructType().add(key, ArrayType(StringType())))[key]
        return transform(
            items,
            lambda item: when(
                item.startswith("{"),
                from_json(item, element_schema, _STRICT_JSON_OPTIONS),
            ),
        )

    def recover_null_arrays(record: Column) -> Column:
        for field, name in zip(schema, normalized_schema.names):
            if isinstance(field.dataType, ArrayType) and isinstance(
                field.dataType.elementType, StructType
            ):
                items = parse_elements(field.name, field.dataType.elementType).cast(
                    normalized_schema[name].dataType
                )
                record = record.withField(
                    f"`{name.replace('`', '``')}`", coalesce(record[name], items)
                )
        return record

    normalized_schema = normalize_field_names(schema)
    return _bind_once(
        from_json(text, schema, _STRICT_JSON_OPTIONS).cast(normalized_schema),
        recover_null_arrays,
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def _get_string_keys(data_type: DataType) -> set[str]:
    """Recursively collect the names of declared string fields."""
    if isinstance(data_type, ArrayType):
        return _get_string_keys(data_type.elementType)
    if not isinstance(data_type, StructType):
        return set()
    declared_fields = [field for field in data_type if not is_inferred(field)]
    string_keys = {
        field.name for field in declared_fields if field.dataType == StringType()
    }
    return string_keys.union(
        *(_get_string_keys(field.dataType) for field in declared_fields)
    )


def is_inferred(field: StructField) -> bool:
    return field.metadata.get("inferred", False)


def has_inferred_fields(data_type: DataType) -> bool:
    """Check whether a type contains a field added by ``widen_schema`` at any nesting level."""
    if isinstance(data_type, ArrayType):
        return has_inferred_fields(data_type.elementType)
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return any(
        is_inferred(field) or has_inferred_fields(field.dataType) for field in fields
    )


def widen_schema(
    declared_schema: StructType, inferred_schema: StructType
) -> StructType:
    """Extend the declared schema with the fields found only in the inferred schema, marking them as inferred."""
    extra_fields = (
        field for field in inferred_schema if field.name not in declared_schema.names
    )
    added_fields = (
        StructField(
            field.name, _simplify_type(field.dataType), metadata={"inferred": True}
        )
        for field in extra_fields
    )
    return StructType([*declared_schema, *added_fields])


def _simplify_type(inferred_type: DataType) -> DataType:
    """Map an inferred type to its JSON-native equivalent. Mixed-type and all-null fields are kept as strings."""
    if isinstance(inferred_type, StructType):
        return widen_schema(StructType(), inferred_type)
    if isinstance(inferred_type, ArrayType):
        return ArrayType(_simplify_type(inferred_type.elementType))
    if isinstance(inferred_type, FractionalType):
        return DoubleType()
    return (
        inferred_type
        if isinstance(inferred_type, (LongType, BooleanType))
        else StringType()
    )


def _to_storable_type(data_type: DataType) -> DataType:
    """Recursively replace empty structs, which file formats cannot store, with strings."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    fields = [
        StructField(
            field.name, _to_storable_type(field.dataType), metadata=field.metadata
        )
        for field in data_type
    ]
    return StructType(fields) if fields else StringType()
