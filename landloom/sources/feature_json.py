"""Parser for features in JSON Lines format, one feature per line.

{"attributes": {"OBJECTID": 7, "DLBM": "011"}, "geometry": {"rings": [[[x, y], ...], ...]}}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    schema_of_variant,
    struct,
    transform,
    when,
)

from landloom.functions import labels
from landloom.operators import layer

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_TYPES = "^(BIGINT|DOUBLE|DECIMAL)"


def parse_features(lines: DataFrame, field: str = "DLBM") -> DataFrame:
    """Parse the JSON feature in `body` and add object_id, label, rings and status columns.

    The status is the first match among 'bad_json', 'no_polygon', 'no_label' and 'ok'. The
    attributes are declared as variants because the class code can be a string or a number.
    """

    def parse_json(coordinate_type: str) -> Column:
        schema = f"""attributes struct<OBJECTID: variant, `{field}`: variant>,
            geometry struct<rings: array<array<array<{coordinate_type}>>>>"""
        return from_json("json", schema, _STRICT)

    # Any non-numeric value nulls the entire typed rings array, even if it is only a point's third
    # element. These rare lines are reparsed as variants and cast one coordinate at a time.
    fallback_rings = transform(
        parse_json("variant")["geometry"]["rings"],
        lambda ring: transform(ring, lambda point: transform(point, _get_number)),
    )
    rings = coalesce("feature.geometry.rings", fallback_rings)
    class_code = col(f"feature.attributes.`{field}`")
    parsed = (
        lines.withColumn("json", when(_is_single_json_object("body"), col("body")))
        .withColumn("feature", parse_json("double"))
        .select(
            *lines.columns,
            expr("feature IS NOT NULL AS is_json"),
            _get_typed_value(
                col("feature.attributes.OBJECTID"), "^BIGINT", "bigint"
            ).alias("object_id"),
            coalesce(
                labels.label_from_text(
                    _get_typed_value(class_code, "^STRING", "string")
                ),
                labels.label_from_number(_get_number(class_code)),
            ).alias("label"),
            struct(rings.alias("rings")).alias("geom"),
        )
    )
    status = """CASE WHEN NOT is_json THEN 'bad_json' WHEN rings IS NULL THEN 'no_polygon'
                     WHEN label IS NULL THEN 'no_label' ELSE 'ok' END"""
    return (
        layer.with_rings(parsed)
        .withColumn("status", expr(status))
        .drop("is_json", "geom")
    )


def _is_single_json_object(column_name: str) -> Column:
    """Check that the column contains exactly one JSON object.

    Spark's parser ignores content after the first value, so the text is parsed as an array
    element followed by a sentinel.
    """
    array_json = expr(f"""'[' || {column_name} || ', {{"end of list": true}}]'""")
    items = from_json(array_json, "array<struct<`end of list`: string>>", _STRICT)
    sentinel_flags = transform(
        items, lambda item: when(item.isNotNull(), item["end of list"].isNotNull())
    )
    return sentinel_flags == expr("array(false, true)")


def _get_typed_value(variant: Column, type_pattern: str, target_type: str) -> Column:
    """Cast a variant to `target_type` if its type matches `type_pattern`, otherwise return null.

    A plain cast would also coerce values of other types.
    """
    return when(
        schema_of_variant(variant).rlike(type_pattern), variant.try_cast(target_type)
    )


def _get_number(variant: Column) -> Column:
    return _get_typed_value(variant, _NUMBER_TYPES, "double")
