"""Infer the schema of raw registry records and detect schema drift between snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    forall,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    posexplode_outer,
    schema_of_variant,
    size,
    struct,
    substring_index,
    try_variant_get,
    when,
)

from plugatlas.jobs import job
from plugatlas.operators.documents import untyped_records
from plugatlas.operators.snapshots import join_previous_snapshot
from plugatlas.sources.datasets import LANDING_FILES
from plugatlas.sources.landing import parse_files, snapshot_folder
from plugatlas.storage.scratch import materialize_with_metrics

# Number of nesting levels flattened in the first pass over the files. A site record has four.
FIRST_PASS_DEPTH = 4


def infer_fields(files: DataFrame) -> DataFrame:
    """Return the inferred type and non-null count of every field in each snapshot, at any nesting depth.

    Records are flattened level by level within a single stage, so only aggregated path counts are shuffled.
    """
    with untyped_records(
        parse_files(files), snapshot_folder().alias("folder")
    ) as records:
        path_counts, depth = _count_paths_to_full_depth(records, FIRST_PASS_DEPTH)
    is_non_null = col("kind") != "VOID"
    return (
        path_counts.select(
            "folder", "count", inline(array_compact(_fields_on_path(depth)))
        )
        .groupBy("folder", "field_path")
        .agg(
            _common_type(collect_set(when(is_non_null, col("kind")))).alias(
                "inferred_type"
            ),
            F.sum(when(is_non_null, col("count")).otherwise(0)).alias("filled_values"),
        )
    )


def _count_paths_to_full_depth(records: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Return the leaf path counts and the depth used, doubling the depth until no nested values remain."""
    is_nested = col(f"kind_{depth - 1}").isin("OBJECT", "ARRAY")
    path_counts, metrics = materialize_with_metrics(
        _count_leaf_paths(records, depth), unopened=count_if(is_nested)
    )
    return (
        _count_paths_to_full_depth(records, 2 * depth)
        if metrics["unopened"]
        else (path_counts, depth)
    )


def _count_leaf_paths(records: DataFrame, depth: int) -> DataFrame:
    """Count the root-to-leaf paths in the records, up to ``depth`` levels.

    At each level, a path stores the key (null for array elements), the value's type, and whether the value
    is the first child of its object or array.
    """
    members = try_variant_get("value", "$", "map<string,variant>")
    elements = try_variant_get("value", "$", "array<variant>")
    value_type = (
        when(col("members").isNotNull(), "OBJECT")
        .when(col("elements").isNotNull(), "ARRAY")
        .otherwise(substring_index(schema_of_variant("value"), "(", 1))
    )
    children = posexplode_outer(coalesce(map_values("members"), "elements")).alias(
        "place", "value"
    )
    container_columns = {"members": members, "elements": elements}
    path_columns = ["folder"]
    nodes = records.withColumns(container_columns)
    for level in range(depth):
        level_columns = {
            f"key_{level}": get("keys", "place"),
            f"kind_{level}": value_type,
            f"first_{level}": col("place") == 0,
        }
        nodes = (
            nodes.select(*path_columns, map_keys("members").alias("keys"), children)
            .withColumns(container_columns)
            .withColumns(level_columns)
        )
        path_columns += level_columns
    return nodes.groupBy(*path_columns).count()


def _fields_on_path(depth: int) -> Column:
    """Return the fields on a leaf path. To avoid double counting, objects and arrays count only on their first path."""
    fields, is_first_path = [], lit(True)
    for level in reversed(range(depth)):
        path = concat_ws(".", *(f"key_{i}" for i in range(level + 1)))
        field = struct(path.alias("field_path"), col(f"kind_{level}").alias("kind"))
        fields.append(when(is_first_path & col(f"key_{level}").isNotNull(), field))
        is_first_path &= coalesce(f"first_{level}", lit(True))
    return array(*fields)


def _common_type(value_types: Column) -> Column:
    """Return the narrowest common type of a field's observed values, falling back to string."""

    def all_types_in(*allowed_types: str) -> Column:
        return (size(value_types) > 0) & forall(
            value_types, lambda value_type: value_type.isin(*allowed_types)
        )

    return (
        when(all_types_in("OBJECT"), "struct")
        .when(all_types_in("ARRAY"), "array")
        .when(all_types_in("BOOLEAN"), "boolean")
        .when(all_types_in("BIGINT"), "long")
        .when(all_types_in("BIGINT", "DECIMAL", "DOUBLE"), "double")
        .otherwise("string")
    )


def detect_schema_drift(fields: DataFrame) -> DataFrame:
    """Return the fields from ``infer_fields`` that changed since the previous snapshot, in folder name order."""
    old_type = col("previous_inferred_type")
    new_type = col("inferred_type")
    drift = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        join_previous_snapshot(fields, "folder", "field_path", "inferred_type")
        .filter(~old_type.eqNullSafe(new_type))
        .withColumns({"drift": drift, "old_type": old_type, "new_type": new_type})
        .select(
            "folder", "field_path", "previous_folder", "drift", "old_type", "new_type"
        )
    )


@job
def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed snapshot's nested schema from all its records, including unknown fields."""
    return infer_fields(LANDING_FILES.read(spark, data_dir))


@job
def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added fields, removed fields and type changes between landed snapshots."""
    return detect_schema_drift(infer_fields(LANDING_FILES.read(spark, data_dir)))
