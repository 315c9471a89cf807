"""Field accessors for JSON and struct records, using only column expressions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructType

_OBJECT_SCHEMA = "map<string, variant>"
# Spark's limits: the JSON parser's default maximum string length, and the maximum variant size.
_DEFAULT_STRING_LIMIT = 20_000_000
_MAX_VARIANT_BYTES = 128 << 20


class JsonRecord(NamedTuple):
    """A parsed JSON record. A path counts as present if it appears in the JSON."""

    value: Column

    @staticmethod
    def parse(text: Column) -> Column:
        """Parse a JSON string into a variant, or null if it is malformed or too large."""
        is_long = F.octet_length(text).between(
            _DEFAULT_STRING_LIMIT, _MAX_VARIANT_BYTES
        )
        with_long_strings = F.from_json(
            text, "variant", {"maxStringLen": str(_MAX_VARIANT_BYTES)}
        )
        return F.when(is_long, with_long_strings).otherwise(F.try_parse_json(text))

    def problem(self, text: Column) -> Column:
        """Return an error code if the text did not parse to a JSON object, otherwise null."""
        is_too_large = self.value.isNull() & (
            F.octet_length(text) > _MAX_VARIANT_BYTES // 2
        )
        is_non_object = self.value.try_cast(_OBJECT_SCHEMA).isNull()
        return F.when(is_too_large, "too_large").when(is_non_object, "not_an_object")

    def paths(self, known_paths: Sequence[str]) -> Column:
        """Return the ``known_paths`` present in the record, preserving their order."""
        depth = max(path.count(".") for path in known_paths)
        record_paths = _field_paths(
            self.value.try_cast(_OBJECT_SCHEMA), F.lit(""), depth
        )
        return F.array_intersect(F.lit(list(known_paths)), record_paths)

    def text(self, path: str) -> Column:
        """Return the value at ``path`` as a string, or an empty string if it is missing or null."""
        return F.coalesce(
            F.try_variant_get(self.value, f"$.{path}", "string"), F.lit("")
        )

    def each(self, path: str, func: Callable[["JsonRecord"], Column]) -> Column:
        """Apply ``func`` to each element of the array at ``path``."""
        items = F.try_variant_get(self.value, f"$.{path}", "array<variant>")
        return F.transform(items, lambda item: func(JsonRecord(item)))


class TypedRecord(NamedTuple):
    """A struct record, as in a union of several layouts. A path counts as present if non-null."""

    value: Column
    kind: DataType

    def problem(self, _: Column) -> Column:
        """Return an error code if the record is null, otherwise null."""
        return F.when(self.value.isNull(), "not_an_object")

    def paths(self, known_paths: Sequence[str]) -> Column:
        """Return the ``known_paths`` present in the record, preserving their order."""
        return F.array_compact(
            F.array(*(F.when(self._has(path), path) for path in known_paths))
        )

    def text(self, path: str) -> Column:
        """Return the value at ``path`` as a string, or an empty string if it is missing or null."""
        return F.coalesce(self._at(path).value.cast("string"), F.lit(""))

    def each(self, path: str, func: Callable[["TypedRecord"], Column]) -> Column:
        """Apply ``func`` to each element of the array at ``path``."""
        items, data_type = self._at(path)
        if not isinstance(data_type, ArrayType):
            items, data_type = F.array(), ArrayType(NullType())
        return F.transform(
            items, lambda item: func(TypedRecord(item, data_type.elementType))
        )

    def _at(self, path: str) -> "TypedRecord":
        value, data_type = self
        for name in path.split("."):
            if not isinstance(data_type, StructType) or name not in data_type.names:
                return TypedRecord(F.lit(None), NullType())
            value = value[name]
            data_type = data_type[name].dataType
        return TypedRecord(value, data_type)

    def _has(self, path: str) -> Column:
        outer_path, _, element_path = path.partition("[].")
        if not element_path:
            return self._at(outer_path).value.isNotNull()
        return F.array_contains(
            self.each(outer_path, lambda item: item._has(element_path)), True
        )


Record = JsonRecord | TypedRecord


def _field_paths(fields: Column, prefix: Column, depth: int) -> Column:
    """Return an object's field paths, recursing up to ``depth`` levels into nested fields."""
    empty_array = F.array().cast("array<string>")

    def get_entry_paths(entry: Column) -> Column:
        path = F.concat(prefix, entry["key"])
        value = entry["value"]
        if not depth:
            return F.array(path)
        items = value.try_cast(f"array<{_OBJECT_SCHEMA}>")
        nested_prefix = F.concat(path, F.when(items.isNull(), ".").otherwise("[]."))
        objects = F.coalesce(items, F.array(value.try_cast(_OBJECT_SCHEMA)))
        nested = F.transform(
            objects, lambda item: _field_paths(item, nested_prefix, depth - 1)
        )
        return F.array_prepend(F.flatten(nested), path)

    return F.coalesce(
        F.flatten(F.transform(F.map_entries(fields), get_entry_paths)), empty_array
    )
