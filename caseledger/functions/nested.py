"""Trimming and renaming the fields of nested structs, also inside arrays.

Fields are addressed by exact dotted paths. Only the schema is walked in Python; the result is a
native expression. A null struct stays null and a struct of nulls stays a struct.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import struct, transform, when
from pyspark.sql.types import ArrayType, DataType, StructType


def reshape(
    value: Column,
    kind: DataType,
    new_name: Callable[[str, str], str | None],
    prefix: str = "",
) -> Column:
    """Rebuild a value with each field called ``new_name(path, name)``; None drops the field."""
    if isinstance(kind, ArrayType) and _contains_structs(kind):
        return transform(
            value, lambda item: reshape(item, kind.elementType, new_name, prefix)
        )
    if not isinstance(kind, StructType):
        return value
    fields = {}
    for field in kind:
        path = prefix + field.name
        name = new_name(path, field.name)
        if name in fields:
            raise ValueError(f"renaming {path} gives two fields called {name}")
        if name is not None:
            fields[name] = reshape(
                value[field.name], field.dataType, new_name, f"{path}."
            )
    return when(
        value.isNotNull(), struct(*(item.alias(name) for name, item in fields.items()))
    )


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """The paths of all fields at every depth."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix)
    if not isinstance(kind, StructType):
        return []
    return [
        path
        for field in kind
        for path in (
            prefix + field.name,
            *field_paths(field.dataType, f"{prefix}{field.name}."),
        )
    ]


def _contains_structs(kind: DataType) -> bool:
    return bool(field_paths(kind))
