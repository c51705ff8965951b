"""Strictly typed field extractors for loosely typed JSON.

`from_json` coerces numbers to strings to fit the schema, cannot distinguish a missing key from a
null, and lets one malformed array element invalidate the others. Here the JSON is parsed once into
a VARIANT and each extractor checks the JSON type, so a type mismatch affects only that field.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder type for values that are not needed, so Spark avoids copying them.
_IGNORED = "struct<ignored: int>"


@dataclass(frozen=True)
class Json:
    """A JSON path into a VARIANT. Navigating to a child extends the path without copying data."""

    document: Column
    path: str = "$"

    def at(self, path: str) -> Json:
        return Json(self.document, self.path + path.removeprefix("$"))

    def get(self, path: str, target_type: str) -> Column:
        return F.try_variant_get(self.document, self.at(path).path, target_type)


Field = Callable[[Json], Column]


def text(path: str) -> Field:
    """Extract a JSON string."""
    return lambda json: _text(json.get(path, "variant"))


def flag(path: str, absent: bool | None = None) -> Field:
    """Extract a JSON boolean, defaulting to `absent` if the key is missing."""
    return _scalar_field(
        path, "boolean", lambda json_type: json_type == "BOOLEAN", absent
    )


def int32(path: str, absent: int | None = None) -> Field:
    """Extract a JSON integer that fits in 32 bits, defaulting to `absent` if the key is missing."""
    return _scalar_field(path, "int", lambda json_type: json_type == "BIGINT", absent)


def int64(path: str) -> Field:
    """Extract a JSON integer that fits in 64 bits."""
    return _scalar_field(path, "bigint", lambda json_type: json_type == "BIGINT")


def number(path: str, absent: float | None = None) -> Field:
    """Extract any JSON number as a double, defaulting to `absent` if the key is missing."""
    return _scalar_field(
        path, "double", lambda json_type: ~json_type.isin("STRING", "BOOLEAN"), absent
    )


def nested_number(path: str, key: str, blank: float) -> Field:
    """Extract the number under `key` in a JSON object, or null if either has the wrong type.

    Defaults to `blank` if the key is missing, or if the object is missing, null, false, 0, "" or [].
    """

    def extract(json: Json) -> Column:
        is_object = json.get(path, _IGNORED).isNotNull()
        serialized = F.coalesce(F.to_json(json.get(path, "variant")), F.lit("null"))
        is_blank = serialized.isin("null", "false", '""', "[]") | (
            serialized.try_cast("double") == 0
        )
        return F.when(is_object, number(f"{path}.{key}", blank)(json)).when(
            is_blank, blank
        )

    return extract


def object_map(path: str) -> Field:
    """Extract a JSON object with dynamic keys as a map of VARIANT values."""
    return lambda json: json.get(path, "map<string, variant>")


def keys(path: str) -> Field:
    """Extract the distinct keys of a JSON object."""
    return lambda json: F.map_keys(json.get(path, f"map<string, {_IGNORED}>"))


def is_nonempty_object(path: str) -> Field:
    """Check whether the value is a JSON object with at least one key; never null."""
    return lambda json: F.coalesce(F.size(keys(path)(json)) > 0, F.lit(False))


def is_container(path: str) -> Field:
    """Check whether the value is a JSON object or array, even an empty one; never null."""
    return lambda json: (
        keys(path)(json).isNotNull() | json.get(path, f"array<{_IGNORED}>").isNotNull()
    )


def string_array(path: str, key: str) -> Field:
    """Extract the string under `key` from each array element. Non-arrays yield an empty array."""

    def extract(json: Json) -> Column:
        values = json.get(path, f"array<struct<{key}: variant>>")[key]
        return F.coalesce(F.transform(values, _text), F.array())

    return extract


def struct_array(path: str, **fields: Field) -> Field:
    """Extract each array element as a struct of `fields`. Non-arrays yield an empty array."""

    def to_struct(item: Column) -> Column:
        return F.struct(
            *(extract(Json(item)).alias(name) for name, extract in fields.items())
        )

    return lambda json: F.coalesce(
        F.transform(json.get(path, "array<variant>"), to_struct), F.array()
    )


def _text(found: Column) -> Column:
    return F.when(F.schema_of_variant(found) == "STRING", found.try_cast("string"))


def _scalar_field(
    path: str,
    target_type: str,
    is_valid_type: Callable[[Column], Column],
    absent: object = None,
) -> Field:
    def extract(json: Json) -> Column:
        # A JSON null is returned as a VARIANT null; only a missing key gives SQL null.
        found = json.get(path, "variant")
        value = F.when(
            is_valid_type(F.schema_of_variant(found)), found.try_cast(target_type)
        )
        return value if absent is None else value.when(found.isNull(), F.lit(absent))

    return extract
