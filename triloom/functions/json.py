"""Schemaless JSON values, stored as Spark variants and read without type coercion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark copies variants recursively. Much deeper nesting would overflow the default JVM stack
# and crash the executor.
SAFE_NESTING_DEPTH = 1_000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# Spark variant type prefix -> JSON type.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def parse_json_array(text: Column, max_depth: int = SAFE_NESTING_DEPTH) -> Column:
    """Parse exactly one JSON array into an array of variants. Return null for any other input.

    Spark stops parsing after the first value and ignores trailing content. To detect this, a
    sentinel is appended, which the parser only reaches if nothing else follows the array.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(",["), sentinel.cast("string"), F.lit("]]")
    )
    options = {**_STRICT_JSON_OPTIONS, "maxNestingDepth": str(max_depth + 1)}
    parsed = F.from_json(wrapped, "array<array<variant>>", options)

    def is_fully_parsed(parts: Column) -> Column:
        return (F.size(parts) == 2) & (
            F.get(F.get(parts, 1), 0).try_cast("bigint") == sentinel
        )

    # Filter a single-element array so that the check and the result share one parse.
    return F.get(F.get(F.filter(F.array(parsed), is_fully_parsed), 0), 0)


def json_type(value: Column) -> Column:
    """Return the type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(type_map, _top_level_type(value)), F.lit("null"))


def json_members(value: Column) -> Column:
    """Convert a JSON object to a map of field name to variant. Return null for non-objects."""
    return value.try_cast("map<string,variant>")


def json_value(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type`` if its JSON type matches; otherwise return null.

    ``data_type`` is ``string``, ``bigint``, ``double``, ``boolean`` or an ``array<...>`` of one
    of them. For arrays, mismatched elements become null, and a scalar of the element type is
    wrapped in a single-element array.
    """
    if data_type.startswith("array<"):
        element_type = data_type.removeprefix("array<").removesuffix(">")
        elements = value.try_cast("array<variant>")
        scalar = json_value(value, element_type)
        return F.coalesce(
            F.transform(elements, lambda element: json_value(element, element_type)),
            F.when(scalar.isNotNull(), F.array(scalar)),
        )
    if data_type == "double":
        type_matches = json_type(value) == "number"
    else:
        type_matches = _top_level_type(value) == data_type.upper()
    return F.when(type_matches, value.try_cast(data_type))


def to_json_record(*columns: Column | str) -> Column:
    """Serialize the columns as a single-line JSON object, omitting null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})


def _top_level_type(value: Column) -> Column:
    """Return the variant's Spark type prefix without inferring its nested schema."""
    return (
        F.when(value.try_cast("array<variant>").isNotNull(), "ARRAY")
        .when(json_members(value).isNotNull(), "OBJECT")
        .otherwise(F.substring_index(F.schema_of_variant(value), "(", 1))
    )
