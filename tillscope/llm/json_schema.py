"""JSON canonicalization and JSON Schema validation as column expressions over variants.

Schemas are passed as data, so one expression serves any number of tools. The supported keywords are
``type``, ``enum``, ``minimum``, ``maximum``, ``required``, ``properties``, ``additionalProperties``
and ``items``. Other keywords are ignored, and validation is skipped if the schema is missing.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.corpus import once

OBJECT = "map<string, variant>"
ARRAY = "array<variant>"
# Maps the first character of a serialized non-numeric JSON value to its type.
TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_canonical_json(text: Column) -> Column:
    """Parse JSON into a canonical variant, or null if it is malformed or has duplicate keys.

    ``to_json`` serializes it with sorted keys and no whitespace. The round trip normalizes 100,
    100.0 and 1e2 to the same representation.
    """
    return F.try_parse_json(F.to_json(F.try_parse_json(text)))


def _get_keyword(schema: Column, keyword: str, data_type: str = "variant") -> Column:
    return F.try_variant_get(schema, f"$.{keyword}", data_type)


def _concat_arrays(*arrays: Column) -> Column:
    return F.flatten(F.array_compact(F.array(*arrays)))


def _make_node(value: Column, schema: Column, path: Column) -> Column:
    """Build a node to validate, storing its JSON type because inferring it requires serialization."""
    type_lookup = F.create_map(
        *[F.lit(part) for pair in TYPE_BY_FIRST_CHAR.items() for part in pair]
    )
    json_type = F.coalesce(
        F.try_element_at(type_lookup, F.left(F.to_json(value), F.lit(1))),
        F.lit("number"),
    )
    return F.struct(
        value.alias("value"),
        schema.alias("schema"),
        path.alias("path"),
        json_type.alias("kind"),
    )


def _node_violations(node: Column) -> Column:
    value = node["value"]
    schema = node["schema"]
    path = node["path"]
    json_type = node["kind"]
    is_numeric = json_type == "number"
    number = value.try_cast("double")
    actual_types = F.array(
        json_type,
        F.when(is_numeric & (number % 1 == 0), "integer").otherwise(json_type),
    )
    allowed_types = _get_keyword(schema, "type")
    allowed_types = F.coalesce(
        allowed_types.try_cast("array<string>"),
        F.array(allowed_types.try_cast("string")),
    )
    enum_values = F.transform(
        _get_keyword(schema, "enum", ARRAY), lambda enum_value: F.to_json(enum_value)
    )
    failure_conditions = {
        "not allowed": ~schema.try_cast("boolean"),
        "wrong type": ~F.arrays_overlap(allowed_types, actual_types),
        "not among the choices": ~F.array_contains(enum_values, F.to_json(value)),
        "too small": is_numeric & (number < _get_keyword(schema, "minimum", "double")),
        "too large": is_numeric & (number > _get_keyword(schema, "maximum", "double")),
    }
    errors = [
        F.when(failed, F.concat(path, F.lit(f": {reason}")))
        for reason, failed in failure_conditions.items()
    ]
    required_keys = _get_keyword(schema, "required", "array<string>")
    missing_keys = F.array_except(required_keys, F.map_keys(value.try_cast(OBJECT)))
    missing_key_errors = F.transform(
        missing_keys, lambda key: F.format_string("%s.%s: missing", path, key)
    )
    return _concat_arrays(F.array_compact(F.array(*errors)), missing_key_errors)


def _child_nodes(node: Column) -> Column:
    value = node["value"]
    schema = node["schema"]
    path = node["path"]

    def expand_object(properties: Column) -> Column:
        def make_property_node(entry: Column) -> Column:
            declared_schema = F.try_element_at(properties, entry["key"])
            property_schema = F.coalesce(
                declared_schema, _get_keyword(schema, "additionalProperties")
            )
            return _make_node(
                entry["value"], property_schema, F.concat_ws(".", path, entry["key"])
            )

        return F.transform(F.map_entries(value.try_cast(OBJECT)), make_property_node)

    def expand_array(item_schema: Column) -> Column:
        def make_item_node(element: Column, index: Column) -> Column:
            return _make_node(
                element, item_schema, F.concat(path, F.lit("["), index, F.lit("]"))
            )

        return F.transform(value.try_cast(ARRAY), make_item_node)

    children = (
        F.when(
            node["kind"] == "object",
            once(_get_keyword(schema, "properties", OBJECT), expand_object),
        )
        .when(
            node["kind"] == "array", once(_get_keyword(schema, "items"), expand_array)
        )
        .otherwise(F.array())
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def find_violations(value: Column, schema: Column, depth: int) -> Column:
    """A value's faults down to ``depth`` levels, such as ``$.stops[1].city: missing``."""

    def make_state(nodes: Column, violations: Column) -> Column:
        return F.struct(nodes.alias("nodes"), violations.alias("found"))

    def validate_level(state: Column, _: Column) -> Column:
        def flat_map_nodes(func: Callable[[Column], Column]) -> Column:
            return F.flatten(F.transform(state["nodes"], func))

        return make_state(
            flat_map_nodes(_child_nodes),
            F.concat(state["found"], flat_map_nodes(_node_violations)),
        )

    initial_state = make_state(
        F.array(_make_node(value, schema, F.lit("$"))), F.array().cast("array<string>")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(depth)), initial_state, validate_level
    )["found"]


def nesting_depth(schemas: DataFrame) -> int:
    """Return the maximum subschema depth in the ``schema`` column, counting the root as 0."""
    schema = F.col("schema")
    wildcard_schemas = F.array(
        _get_keyword(schema, "items"), _get_keyword(schema, "additionalProperties")
    )
    subschemas = _concat_arrays(
        F.map_values(_get_keyword(schema, "properties", OBJECT)),
        F.array_compact(wildcard_schemas),
    )
    depth = 0
    while not (
        schemas := schemas.select(F.explode(subschemas).alias("schema"))
    ).isEmpty():
        depth += 1
    return depth
