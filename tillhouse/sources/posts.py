"""Bulk validation of posted JSON transactions using Spark's built-in JSON parser."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    inline,
    is_variant_null,
    lit,
    nvl2,
    schema_of_variant,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, VariantType

from tillhouse.functions.dates import parse_iso_date
from tillhouse.functions.numbers import is_whole, parse_double
from tillhouse.functions.rules import DISCOUNT_RANGE, QUANTITY_RANGE, REGIONS, holds
from tillhouse.schemas import BIGINT, INT, SOURCE_FIELDS, SOURCE_TYPES, TEXT, struct_of

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def validate_posts(posts: DataFrame) -> DataFrame:
    """Add the decoded source fields and a ``faults`` array, which is empty for accepted posts.

    Each validation error has a ``field_name`` and the first applicable ``reason``: ``missing``,
    ``type`` or ``range``. A body that is not a single JSON object gets one ``malformed`` error.
    Blank customers and negative amounts pass validation and are flagged in silver. Supports both
    batch and streaming DataFrames.
    """
    # The generator stops predicate pushdown from duplicating the parse in every field's check.
    parsed = posts.select(
        "*", explode(array(_parse_with_sentinel(col("body")))).alias("sent")
    )
    payload = get("sent", 0)
    decoded = parsed.select(
        *posts.columns,
        holds(_is_single_object(col("sent"), col("body"))).alias("well_formed"),
        struct(*(_is_present(n, payload[n]).alias(n) for n in SOURCE_FIELDS)).alias(
            "given"
        ),
        inline(
            array(
                struct(*(_decode_field(n, payload[n]).alias(n) for n in SOURCE_FIELDS))
            )
        ),
    )
    reasons = [_error_reason(name) for name in SOURCE_FIELDS]
    checks = array(*map(_error_struct, SOURCE_FIELDS, reasons))
    # Array filters run without codegen, so short-circuit the common case of a valid post.
    errors = (
        when(~col("well_formed"), array(_error_struct("body", lit("malformed"))))
        .when(coalesce(*reasons).isNull(), array())
        .otherwise(F.filter(checks, lambda check: check["reason"].isNotNull()))
    )
    return decoded.select(
        *posts.columns,
        *(
            col(name).try_cast(dtype).alias(name)
            for name, dtype in SOURCE_TYPES.items()
        ),
        errors.alias("faults"),
    )


def is_accepted() -> Column:
    """Return whether a validated post has no validation errors."""
    return size("faults") == 0


def get_accepted_posts(validated: DataFrame) -> DataFrame:
    """Return the accepted posts, projected to the staging table schema."""
    return validated.where(is_accepted()).select(
        "request_id", col("received_at").alias("staged_at"), *SOURCE_FIELDS
    )


def get_rejected_posts(validated: DataFrame) -> DataFrame:
    """Return the rejected posts with their raw bodies and validation errors."""
    return validated.where(~is_accepted()).select(
        "request_id", "received_at", "body", "faults"
    )


def explode_validation_errors(validated: DataFrame) -> DataFrame:
    """Return one row per validation error, for reporting back to the client."""
    return validated.select("request_id", inline("faults"))


def _parse_with_sentinel(body: Column) -> Column:
    """Parse ``[body, {"_end": hash of body}]``.

    The parser normally stops after one value and ignores the rest. Inside an array, trailing text
    either fails to parse or displaces the sentinel. Variants preserve each value's JSON type.
    """
    sentinel = concat(lit(',{"_end":'), xxhash64(body).cast("string"), lit("}]"))
    schema = struct_of(**dict.fromkeys(SOURCE_FIELDS, VariantType()), _end=BIGINT)
    return from_json(
        concat(lit("["), body, sentinel), ArrayType(schema), _STRICT_JSON_OPTIONS
    )


def _is_single_object(parsed: Column, body: Column) -> Column:
    return get(parsed, 0).isNotNull() & (get(parsed, 1)["_end"] == xxhash64(body))


def _is_present(name: str, value: Column) -> Column:
    """Return whether the field is present and not null.

    Values a variant cannot represent, such as objects with duplicate keys, count as present.
    """
    in_body = get_json_object("body", f"$.{name}").isNotNull()
    return nvl2(value, ~is_variant_null(value), in_body)


def _decode_field(name: str, value: Column) -> Column:
    """Decode a field as a string or double.

    Returns null if the JSON type is wrong or an integer field has a fractional value.
    """
    text = value.try_cast("string")
    if SOURCE_TYPES[name] == TEXT:
        return when(schema_of_variant(value) == "STRING", text)
    # A JSON number that overflows a double becomes infinite, as does the equivalent string.
    overflowed = when(schema_of_variant(value) == "DOUBLE", value.try_cast("double"))
    number = coalesce(parse_double(text), overflowed)
    return when(is_whole(text), number) if SOURCE_TYPES[name] == INT else number


def _error_reason(name: str) -> Column:
    value = col(name)
    has_valid_type = (
        parse_iso_date(value) if name == "event_date" else value
    ).isNotNull()
    reason = when(~col("given")[name], "missing").when(~has_valid_type, "type")
    if name == "region":
        return reason.when(~value.isin(*REGIONS), "range")
    if name == "quantity":
        return reason.when(~value.between(*QUANTITY_RANGE), "range")
    if name == "discount_pct":
        return reason.when(~value.between(*DISCOUNT_RANGE), "range")
    return reason


def _error_struct(name: str, reason: Column) -> Column:
    return struct(lit(name).alias("field_name"), reason.alias("reason"))
