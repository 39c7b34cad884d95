"""Functions for parsing potentially malformed JSON from external systems."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    concat,
    from_json,
    lit,
    make_valid_utf8,
    map_entries,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType, StructType

from caseledger.functions.evaluation import with_value
from caseledger.schemas import STRING, build_schema

_PARSE_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "mistyped"}
_STRING_TAIL_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+")'
# Spark's parser accepts unquoted NaN and infinities; valid JSON has no N or I outside strings.
_UNQUOTED_NON_FINITE_PATTERN = rf'\A(?:[^"NI]++|"{_STRING_TAIL_PATTERN})*+[NI]'

# Maps a value's first character to its JSON type; "s" is the prefix `members` adds to strings.
_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def parse_object(raw: Column, schema: StructType | MapType) -> Column:
    """Parse bytes or text into a struct of ``body`` and ``mistyped``.

    ``body`` is null unless the input is exactly one well-formed UTF-8 JSON object. A member of the
    wrong type is parsed as null and sets ``mistyped`` to true.

    ``from_json`` alone ignores content after the first object and returns the same all-null struct
    for malformed input as for ``{}``. To detect both cases, the input is wrapped as the first value
    of a map whose two keys are the input's hash. The input cannot forge its own hash, so the map
    has exactly these keys only if the input is a single value.
    """
    wrapper_schema = build_schema(sealed=MapType(STRING, schema), mistyped=STRING)

    def parse(text: Column) -> Column:
        hash_key = xxhash64(text).cast("string")

        def unwrap(parsed: Column) -> Column:
            wrapper = parsed["sealed"]
            body = when(
                map_keys(wrapper) == array_repeat(hash_key, 2), map_values(wrapper)[0]
            )
            return struct(
                body.alias("body"), parsed["mistyped"].isNotNull().alias("mistyped")
            )

        maybe_non_finite = (
            text.contains("NaN") | text.contains("INF") | text.contains("Infinity")
        )
        prefix = lit('{"sealed":{"')
        suffix = lit('":null}}')
        wrapped = concat(prefix, hash_key, lit('":'), text, lit(',"'), hash_key, suffix)
        strict_json = when(
            ~(maybe_non_finite & text.rlike(_UNQUOTED_NON_FINITE_PATTERN)), wrapped
        )
        return with_value(
            from_json(strict_json, wrapper_schema, _PARSE_OPTIONS), unwrap
        )

    return with_value(try_validate_utf8(raw.cast("string")), parse)


def string_or_null(member: Column) -> Column:
    """Return the value of a variant member if it is a JSON string, otherwise null."""
    return when(schema_of_variant(member) == "STRING", member.cast("string"))


def members(raw: Column) -> Column:
    """Return the top-level members of a JSON object, or null for any other input.

    Duplicate keys keep their last value. Spark parses ``12`` and ``"12"`` as the same text, so
    every string is prefixed with a type marker before parsing. Read the array elements with the
    ``member_`` functions, which handle the prefix.
    """
    text = try_validate_utf8(raw.cast("string"))
    prefixed = regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', '"s$1')
    return with_value(
        parse_object(prefixed, MapType(STRING, STRING))["body"], _deduplicate_entries
    )


def _deduplicate_entries(pairs: Column) -> Column:
    keys = map_keys(pairs)
    entries = map_entries(pairs)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    all_distinct = size(array_distinct(keys)) == size(keys)
    return when(all_distinct, entries).otherwise(F.filter(entries, is_last_occurrence))


def member_name(member: Column) -> Column:
    """Return a member's name without the type prefix."""
    return substr(member["key"], lit(2))


def member_type(member: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    json_type = when(member["value"].isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(member["value"].startswith(first_char), type_name)
    return json_type.otherwise("number")


def member_text(member: Column) -> Column:
    """Return a member's value: unquoted for strings, null for JSON null, otherwise JSON text."""
    value = member["value"]
    unprefixed = regexp_replace(value, f'"s{_STRING_TAIL_PATTERN}', '"$1')
    return when(value.startswith("s"), substr(value, lit(2))).otherwise(unprefixed)


def filter_json_paths(
    raw: Column, allow: Sequence[str] | None = None, block: Sequence[str] = ()
) -> Column:
    """Filter a JSON object to the ``allow`` paths, if given, and drop the ``block`` paths.

    Paths are dot-separated and case-sensitive; missing paths are ignored. Retained values are
    unchanged at every depth. Returns compact JSON, or null if the input is not an object.
    """
    allowed = _group_paths_by_root(allow or ())
    blocked = _group_paths_by_root(block)

    def quote(text: Column) -> Column:
        return regexp_extract(to_json(array(text)), r"(?s)\[(.*)]", 1)

    def serialize_member(member: Column) -> Column:
        name = member_name(member)
        text = member_text(member)
        json_type = member_type(member)
        unfiltered = when(json_type == "string", quote(text)).otherwise(
            coalesce(text, lit("null"))
        )
        filtered = unfiltered if allow is None else lit(None)
        for root in allowed.keys() | blocked.keys():
            is_allowed = allow is None or root in allow
            if root in block or not (is_allowed or root in allowed):
                value = lit(None)
            elif is_allowed and root not in blocked:
                value = unfiltered
            else:
                nested_allow = None if is_allowed else allowed[root]
                nested = filter_json_paths(text, nested_allow, blocked.get(root, ()))
                value = when(json_type == "object", nested).otherwise(
                    unfiltered if is_allowed else None
                )
            filtered = when(name == root, value).otherwise(filtered)
        return concat(quote(name), lit(":"), filtered)

    return concat(
        lit("{"), array_join(transform(members(raw), serialize_member), ","), lit("}")
    )


def _group_paths_by_root(paths: Sequence[str]) -> dict[str, list[str]]:
    """Map the first segment of each path to its non-empty subpaths."""
    grouped = {}
    for root, _, subpath in (path.partition(".") for path in paths):
        grouped.setdefault(root, []).extend([subpath] if subpath else [])
    return grouped
