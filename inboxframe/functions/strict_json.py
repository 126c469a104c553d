"""Strict JSON decoding and encoding.

Spark's parsers are permissive: they ignore text after the first value and coerce members to the
requested type. Tool arguments and gateway responses must be parsed exactly as written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    explode,
    from_json,
    get,
    isnull,
    length,
    lit,
    printf,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITE_SPACE = " \t\r\n"
# Control characters whose six-character escape contains a hexadecimal letter.
_LETTER_ESCAPES = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)
# Matches any strings and punctuation since the previous match, followed by a number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_NUMBER_PARTS_PATTERN = r"(-?[0-9]+)\.?([0-9]*)[eE]?(.*)"


def with_json(df: DataFrame, text: Column, members: Sequence[str]) -> DataFrame:
    """Add ``json_kind`` and ``json``, a struct of the named top-level members as variants.

    The kind is ``object``, ``null`` or ``other`` if the text is exactly one JSON value, and
    ``invalid`` otherwise. Only objects have members. Names are case-sensitive, and duplicate keys
    resolve to the last value. A missing member is SQL null, while a JSON null is a variant null.

    To detect trailing content, the text is wrapped in an array with its hash as a sentinel.
    The sentinel is parsed as the second element only if exactly one complete value precedes it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    is_parsed = try_variant_get("_parsed", "$[1]", "string") == sentinel
    extracted = struct(
        *(
            try_variant_get("_parsed", f"$[0].{name}", "variant").alias(name)
            for name in members
        )
    )
    # The variant parser is faster but rejects duplicate keys, which JSON allows.
    is_fallback_valid = (
        get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1) == sentinel
    )
    schema = StructType([StructField(name, VariantType()) for name in members])
    decoded = when(is_parsed, extracted).when(
        is_fallback_valid, from_json(text, schema, _STRICT_JSON_OPTIONS)
    )
    first_char = substring(btrim(text, lit(_WHITE_SPACE)), 1, 1)
    kind = (
        when(isnull("json"), "invalid")
        .when(first_char == "{", "object")
        .when(first_char == "n", "null")
        .otherwise("other")
    )
    # The explode blocks predicate pushdown, so downstream filters do not re-parse the text.
    return (
        df.withColumn("_parsed", try_parse_json(wrapped))
        .withColumn("json", explode(array(decoded)))
        .withColumn("json_kind", kind)
        .drop("_parsed")
    )


def as_string(member: Column) -> Column:
    """Return the member if it is a JSON string, otherwise null."""
    return when(schema_of_variant(member) == "STRING", member.try_cast("string"))


def as_boolean(member: Column) -> Column:
    """Return the member if it is a JSON boolean, otherwise null."""
    return when(schema_of_variant(member) == "BOOLEAN", member.try_cast("boolean"))


def extract_raw_member(text: Column, name: str) -> Column:
    """Extract a non-string member of a valid JSON object as compact JSON, preserving key order.

    Spark's parsers round long numbers, so numbers pass through as sentinel-delimited strings.
    """
    sentinel = F.hex(xxhash64(text))
    quoted = regexp_replace(
        text, lit(_NEXT_NUMBER_PATTERN), printf(lit('$1"<%s$2%<s>"'), sentinel)
    )
    member = from_json(
        quoted, StructType([StructField(name, StringType())]), _STRICT_JSON_OPTIONS
    )[name]
    return regexp_replace(member, printf(lit('"?<%s|%<s>"?'), sentinel), lit(""))


def as_count(member: Column, raw_text: Column) -> Column:
    """Return the member if it is a whole, non-negative JSON number that fits a bigint, else null.

    Numbers the parser may have rounded are re-parsed from ``raw_text``, the output of
    ``extract_raw_member``.
    """
    variant_type = schema_of_variant(member)
    is_exact = (variant_type == "BIGINT") | variant_type.like("DECIMAL(%,0)")
    value = when(is_exact, member.try_cast("decimal(20,0)").try_cast("long")).when(
        variant_type == "DOUBLE", transform(array(raw_text), _parse_exact_bigint)[0]
    )
    return when(value >= 0, value)


def to_compact_json(value: Column) -> Column:
    """Serialize to JSON with no extra whitespace and lowercase ``\\u00xx`` escapes."""
    text = to_json(value)
    # Temporarily replace escaped backslashes with NUL, which never occurs in JSON text, so that a
    # literal backslash followed by "u001F" is not mistaken for an escape.
    normalized = replace(text, lit("\\\\"), lit("\0"))
    for code in _LETTER_ESCAPES:
        normalized = replace(normalized, lit(f"\\u{code:04X}"), lit(f"\\u{code:04x}"))
    normalized = replace(normalized, lit("\0"), lit("\\\\"))
    return when(text.contains("\\u00"), normalized).otherwise(text)


def _parse_exact_bigint(number: Column) -> Column:
    """Parse a JSON number literal as a bigint, or return null if not exactly representable."""
    integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    trailing_zeros = (
        zeroifnull(exponent.try_cast("double")) + length(integer_part) - length(digits)
    )
    expanded = concat(digits, repeat(lit("0"), trailing_zeros.try_cast("int")))
    return when(digits.isin("", "-"), 0).when(
        trailing_zeros.between(0, 18), expanded.try_cast("long")
    )
