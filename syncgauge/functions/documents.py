"""Strict parsing of JSON strings with an unknown schema.

Spark's variant parser is fast but rejects some valid JSON: very deep nesting, very long keys and
numbers, and duplicate keys. Only rejected inputs fall back to a slower path without these limits.
"""

import json
import re
from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncgauge.functions import ColumnOrName, as_column, chain_transforms

# Maximum nesting depth of a variant.
_MAX_VARIANT_DEPTH = 1000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_STRING_PATTERN = r'"(?:[^"\\]|\\.){0,1000}+"'
_VALID_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NODE_SCHEMA = "struct<path:string,value:variant,members:map<string,variant>,elements:array<variant>>"


def parse_json_document(text: ColumnOrName) -> Column:
    """Parse the text as a variant; null unless it is exactly one value that the parser accepts.

    `try_parse_json` stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array with its own hash appended as a sentinel. The sentinel parses as
    the second element only if nothing follows the first value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap_if_valid(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "long") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return chain_transforms(F.try_parse_json(wrapped), unwrap_if_valid)


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether the entire text is exactly one JSON value. Never null."""
    return parse_json_document(text).isNotNull() | _is_single_json_value(
        _strip_long_field_names(text)
    )


def extract_json_field(
    text: ColumnOrName, field_path: Sequence[str], data_type: str
) -> Column:
    """Extract a nested field as a struct of `valid` (the text is valid JSON) and `part` (the value).

    `part` has the SQL type `data_type`, and is null if the field is missing or has an incompatible
    type. For duplicate keys, the last value is used.
    """
    schema = reduce(
        lambda acc, name: f"struct<{name}: {acc}>", reversed(field_path), data_type
    )
    sanitized = _strip_long_field_names(text)

    def build_result(valid: bool, value: Column) -> Column:
        return F.struct(F.lit(valid).alias("valid"), value.alias("part"))

    def extract_field(document: Column) -> Column:
        variant_value = F.try_variant_get(
            document, ".".join(["$", *field_path]), data_type
        )
        fallback_struct = F.from_json(sanitized, schema, _STRICT_JSON_OPTIONS)
        return (
            F.when(document.isNotNull(), build_result(True, variant_value))
            .when(
                _is_single_json_value(sanitized),
                build_result(True, reduce(getitem, field_path, fallback_struct)),
            )
            .otherwise(build_result(False, F.lit(None).cast(data_type)))
        )

    return chain_transforms(parse_json_document(text), extract_field)


def extract_json_shape(text: ColumnOrName) -> Column:
    """Replace string values with empty strings and numbers with 0; null for invalid JSON.

    Keys are preserved, so the result has the same paths and types as the original document.
    """
    # \G anchors each match to the end of the previous one, so none can start inside a string.
    next_string_pattern = (
        rf'\G(?<skipped>(?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}'
    )
    next_number_pattern = (
        rf'\G(?<skipped>(?:[^"0-9-]++|{_STRING_PATTERN})*+)[0-9.eE+-]++'
    )
    strings_masked = F.regexp_replace(text, next_string_pattern, '${skipped}""')
    shape = F.regexp_replace(strings_masked, next_number_pattern, "${skipped}0")
    return F.when(is_valid_json(text), shape)


def extract_json_paths(text: ColumnOrName) -> Column:
    """Return the distinct (path, json_type) pairs; empty if `parse_json_document` returns null.

    The root is '$'; an object field appends '.name' and an array element '[]'. The document is
    traversed breadth-first, with the number of opening brackets as an upper bound on its depth.
    """
    root = F.transform(
        F.filter(
            F.array(parse_json_document(text)), lambda document: document.isNotNull()
        ),
        lambda document: _build_node(F.lit("$"), document),
    )

    def build_state(level: Column, seen: Column) -> Column:
        return F.struct(level.alias("level"), seen.alias("seen"))

    def visit_level(state: Column, _: Column) -> Column:
        children = F.flatten(F.transform(state["level"], _get_child_nodes))
        seen = F.array_union(
            state["seen"], F.transform(state["level"], _encode_typed_path)
        )
        return F.when(
            F.size(state["level"]) > 0, build_state(children, seen)
        ).otherwise(state)

    def decode_typed_path(typed_path: Column) -> Column:
        parts = F.split(typed_path, " ", 2)
        return F.struct(parts[1].alias("path"), parts[0].alias("json_type"))

    max_depth = F.least(
        F.regexp_count(text, F.lit(r"[\[{]")), F.lit(_MAX_VARIANT_DEPTH)
    )
    initial_state = build_state(
        root.cast(f"array<{_NODE_SCHEMA}>"), F.array().cast("array<string>")
    )
    final_state = F.aggregate(
        F.array_repeat(F.lit(0), max_depth + 1), initial_state, visit_level
    )
    return F.transform(final_state["seen"], decode_typed_path)


def extract_json_paths_with_fallback(valid_text: ColumnOrName) -> Column:
    """Run `extract_json_paths` on known-valid JSON, using a Python UDF if variant parsing fails."""
    token_pattern = (
        rf"({_STRING_PATTERN})\s*+:|({_STRING_PATTERN}|[][{{}}]|[^][{{}},\s]++)"
    )
    type_by_first_char = dict(
        zip('{["tfn', ["object", "array", "string", "boolean", "boolean", "null"])
    )

    @F.udf("array<struct<path: string, json_type: string>>", useArrow=True)
    def extract_paths_udf(text: str | None) -> list[tuple[str, str]] | None:
        if text is None:
            return None
        typed_paths = set()
        path_stack = [""]
        segment = "$"
        for name, token in re.findall(token_pattern, text):
            if name:
                segment = "." + json.loads(name).encode(errors="replace").decode()
            elif token in "]}":
                path_stack.pop()
            else:
                typed_paths.add(
                    (
                        path := path_stack[-1] + segment,
                        type_by_first_char.get(token[0], "number"),
                    )
                )
                if token in "[{":
                    path_stack.append(path)
                segment = "[]"
        return list(typed_paths)

    unparsed_text = F.when(
        parse_json_document(valid_text).isNull(), as_column(valid_text)
    )
    return F.coalesce(extract_paths_udf(unparsed_text), extract_json_paths(valid_text))


def _strip_long_field_names(text: ColumnOrName) -> Column:
    """Blank out very long keys: the parser's limit is not configurable and no caller reads them."""
    long_name_pattern = rf'\G((?:[^"]++|{_SHORT_STRING_PATTERN}|{_STRING_PATTERN}(?!\s*+:))*+){_VALID_STRING_PATTERN}'
    return F.regexp_replace(text, long_name_pattern, '$1""')


def _is_single_json_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, using `from_json`.

    Only a single complete value parses both as an object field value and as an array element
    when followed by a sentinel.
    """

    def parses_with_sentinel(value: Column) -> Column:
        sentinel = F.xxhash64(value)
        wrapped = F.concat(
            F.lit('{"value":'), value, F.lit(',"seal":'), sentinel, F.lit("}")
        )
        return F.from_json(wrapped, "seal long", _STRICT_JSON_OPTIONS)[
            "seal"
        ].eqNullSafe(sentinel)

    return F.forall(
        F.array(text, F.concat(F.lit("["), text, F.lit("]"))), parses_with_sentinel
    )


def _build_node(path: Column, value: Column) -> Column:
    return F.struct(
        path.alias("path"),
        value.alias("value"),
        F.try_variant_get(value, "$", "map<string,variant>").alias("members"),
        F.try_variant_get(value, "$", "array<variant>").alias("elements"),
    )


def _get_child_nodes(node: Column) -> Column:
    members = F.transform(
        F.map_entries(node["members"]),
        lambda member: _build_node(
            F.concat(node["path"], F.lit("."), member["key"]), member["value"]
        ),
    )
    elements = F.transform(
        node["elements"],
        lambda element: _build_node(F.concat(node["path"], F.lit("[]")), element),
    )
    return F.coalesce(members, elements, F.array())


def _encode_typed_path(node: Column) -> Column:
    """Encode type and path as a string: set operations hash strings but compare structs pairwise."""
    scalar_type = F.schema_of_variant(node["value"])
    json_type = (
        F.when(node["members"].isNotNull(), "object")
        .when(node["elements"].isNotNull(), "array")
        .when(F.is_variant_null(node["value"]), "null")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )
    return F.concat_ws(" ", json_type, node["path"])
