"""Parsing of untrusted JSON with strict schema enforcement.

``from_json`` alone is too lenient in some cases and too strict in others: it ignores content after
the first value, coerces numbers to strings, and drops a whole array if one element has the wrong
type. Variant parsing avoids these problems but is several times slower. ``read_json`` therefore
uses ``from_json`` as a fast path and falls back to variant parsing for the few inputs where the
result may be wrong.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    exists,
    from_json,
    instr,
    is_valid_utf8,
    is_variant_null,
    length,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from orderflow.functions.arrays import let
from orderflow.schemas import LONG, TEXT, struct_type

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
# Matches strings that from_json may have coerced from an array, object, number or boolean.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:[-+.\deE]++|true|false)\z)'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make variant parsing keep the last value of a duplicate key instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_json(
    text: Column, declared: StructType | ArrayType, report_types: bool = False
) -> Column:
    """Parse ``text`` with the ``declared`` schema into a struct of ``content`` and ``fault``.

    Fields not in the schema are dropped. A value of the wrong type becomes null without affecting
    its siblings. ``fault`` is ``MALFORMED`` unless the text is exactly one complete UTF-8 JSON
    object (or array, for an array schema). With ``report_types``, it is ``WRONG_TYPE`` if a
    numeric, object or array field has a type mismatch. Otherwise it is null.
    """
    is_array = isinstance(declared, ArrayType)
    fast_path = (_try_parse_array if is_array else _try_parse_object)(text, declared)
    fallback = let(
        parse_json(text), lambda value: _read_variant(value, declared, report_types)
    )
    return coalesce(when(is_valid_utf8(text), fast_path), fallback)


def parse_json(text: Column) -> Column:
    """Parse ``text`` as a variant, or return null unless it is one complete UTF-8 JSON value.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in
    an array with its own hash as a sentinel, which must come back as the second element.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast(TEXT), lit("]"))

    def unwrap(pair: Column) -> Column:
        sentinel_matches = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(sentinel_matches, try_variant_get(pair, "$[0]", "variant"))

    return let(when(is_valid_utf8(text), try_parse_json(wrapped)), unwrap)


def get_field(value: Column, name: str) -> Column:
    """Return a field of a variant object, or null if it is missing or ``value`` isn't an object."""
    return try_variant_get(value, f"$.{name}", "variant")


def variant_to_map(value: Column) -> Column:
    """Cast a variant object to a map of variants. Other values become null."""
    return value.try_cast(MapType(TEXT, VariantType()))


def elements(value: Column) -> Column:
    """Cast a variant array to an array of variants. Other values become null."""
    return value.try_cast(ArrayType(VariantType()))


def is_object(value: Column) -> Column:
    """Return whether a variant is an object."""
    return value.try_cast(StructType()).isNotNull()


def is_integer(value: Column) -> Column:
    """Return whether a variant is an integer of at most 64 bits, with no fraction or exponent."""
    return schema_of_variant(value) == "BIGINT"


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant, or SQL null if the value is missing.

    The name is one of ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """

    def to_json_type(sql_type: Column) -> Column:
        return (
            when(sql_type.startswith("OBJECT"), "object")
            .when(sql_type.startswith("ARRAY"), "array")
            .when(sql_type == "STRING", "string")
            .when(sql_type == "BOOLEAN", "boolean")
            .when(sql_type == "VOID", "null")
            .when(sql_type.isNotNull(), "number")
        )

    return let(schema_of_variant(value), to_json_type)


def _parse_result(content: Column, error: Column | None = None) -> Column:
    return struct(content.alias("content"), lit(error).cast(TEXT).alias("fault"))


def _try_parse_object(text: Column, declared: StructType) -> Column:
    """Parse an object with ``from_json``, returning null if the result may be wrong.

    The text's hash is inserted as a sentinel field before the final brace. It is parsed only if
    that brace closes the top-level object, which rules out trailing content.
    """
    sentinel = xxhash64(text)
    suffix_length = when(text.endswith("}"), 1).when(text.endswith("}\n"), 2)
    prefix = substring(text.cast("binary"), 1, octet_length(text) - suffix_length)
    with_sentinel = concat(
        prefix.cast(TEXT), lit(',"_seal":'), sentinel.cast(TEXT), lit("}")
    )

    def validate(parsed: Column) -> Column:
        is_complete = parsed["_error"].isNull() & (parsed["_seal"] == sentinel)
        content = struct(*[parsed[name].alias(name) for name in declared.names])
        return when(
            is_complete & ~_has_ambiguous_string(parsed, declared),
            _parse_result(content),
        )

    parse_schema = struct_type(declared, _seal=LONG, _error=TEXT)
    return let(from_json(with_sentinel, parse_schema, _STRICT_JSON_OPTIONS), validate)


def _try_parse_array(text: Column, declared: ArrayType) -> Column:
    """Parse an array with ``from_json``, returning null if the result may be wrong.

    The first closing bracket must be the last character, which rules out trailing content.
    """
    is_flat = instr(text, "]") == length(text)
    wrapped = when(is_flat, concat(lit('{"items":'), text, lit("}")))

    def validate(parsed: Column) -> Column:
        items = parsed["items"]
        is_complete = parsed["_error"].isNull() & items.isNotNull()
        return when(
            is_complete & ~_has_ambiguous_string(items, declared), _parse_result(items)
        )

    return let(
        from_json(
            wrapped, struct_type(items=declared, _error=TEXT), _STRICT_JSON_OPTIONS
        ),
        validate,
    )


def _has_ambiguous_string(content: Column, declared: DataType) -> Column:
    if isinstance(declared, StructType):
        field_checks = [
            _has_ambiguous_string(content[field.name], field.dataType)
            for field in declared
            if not isinstance(field.dataType, (NumericType, VariantType))
        ]
        return reduce(or_, field_checks, lit(False))
    if isinstance(declared, ArrayType):
        any_ambiguous = exists(
            content, lambda item: _has_ambiguous_string(item, declared.elementType)
        )
        return any_ambiguous.eqNullSafe(True)
    return content.rlike(_MAYBE_NON_STRING_PATTERN).eqNullSafe(True)


def _read_variant(value: Column, declared: DataType, report_types: bool) -> Column:
    def build_result(partially_typed: Column) -> Column:
        error = when(partially_typed.isNull(), MALFORMED)
        if report_types:
            error = error.when(_has_type_mismatch(value, declared), WRONG_TYPE)
        return _parse_result(_cast_leaves(partially_typed, declared), error)

    return let(value.try_cast(_variant_leaf_schema(declared)), build_result)


def _variant_leaf_schema(declared: DataType) -> DataType:
    """Return the declared schema with every leaf type replaced by variant."""
    if isinstance(declared, StructType):
        return struct_type(
            **{field.name: _variant_leaf_schema(field.dataType) for field in declared}
        )
    if isinstance(declared, ArrayType):
        return ArrayType(_variant_leaf_schema(declared.elementType))
    return VariantType()


def _cast_leaves(value: Column, declared: DataType) -> Column:
    """Cast variant leaves to their declared types. Mismatched values become null."""
    if isinstance(declared, StructType):
        fields = [
            _cast_leaves(value[field.name], field.dataType).alias(field.name)
            for field in declared
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(declared, ArrayType):
        return transform(value, lambda item: _cast_leaves(item, declared.elementType))
    if isinstance(declared, VariantType):
        return value
    if isinstance(declared, StringType):
        type_matches = schema_of_variant(value) == "STRING"
    elif isinstance(declared, IntegralType):
        type_matches = is_integer(value)
    else:
        type_matches = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(type_matches, value.try_cast(declared))


def _has_type_mismatch(value: Column, declared: DataType) -> Column:
    """Recursively check numeric, object and array fields for non-null values of the wrong type."""
    is_present = value.isNotNull() & ~is_variant_null(value)
    if isinstance(declared, StructType):
        child_mismatches = [
            _has_type_mismatch(get_field(value, field.name), field.dataType)
            for field in declared
            if field.dataType != TEXT
        ]
        return when(
            is_object(value), reduce(or_, child_mismatches, lit(False))
        ).otherwise(is_present)
    if isinstance(declared, ArrayType):
        child_mismatches = exists(
            elements(value), lambda item: _has_type_mismatch(item, declared.elementType)
        )
        return coalesce(child_mismatches, is_present)
    return _cast_leaves(value, declared).isNull() & is_present
