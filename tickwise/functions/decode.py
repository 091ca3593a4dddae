"""Column expressions that turn a raw message body into typed trade fields.

The body is parsed once into a VARIANT (``try_parse_json``); each field is
then pulled out once as a VARIANT and read with an explicit JSON-type check,
so a quoted number, a float volume or a zoned time never slips through a
lenient cast. Everything runs in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds as ``schema_of_variant`` reports them.
_INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# ISO-8601 local date-time, 'T' separator, optional fraction of 1 to 6 digits.
_LOCAL_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def body_text(value: Column) -> Column:
    """The body as a string, or null when it is null or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_object(text: Column) -> Column:
    """VARIANT of the body when it is exactly one JSON object, else null."""
    # The parser stops after the first complete value. So the text is put in an array before its own
    # checksum, which it cannot contain: whatever follows the object breaks the array or moves the checksum.
    starts_object = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    checksum = F.xxhash64(text)
    listed = F.when(starts_object, F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))))
    only = (F.try_variant_get(listed, "$[1]", "bigint") == checksum) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(only, F.try_variant_get(listed, "$[0]", "variant"))


def field(v: Column, name: str) -> Column:
    """Top-level field ``name`` of an object VARIANT: SQL null when absent, VARIANT null when JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(f: Column) -> Column:
    return F.schema_of_variant(f)


def as_string(f: Column) -> Column:
    """A JSON string, kept exactly; any other JSON type gives null."""
    return F.when(kind(f) == "STRING", F.try_variant_get(f, "$", "string"))


def as_decimal(f: Column, precision: int, scale: int) -> Column:
    """A JSON number rounded half up to ``scale`` places; null if out of range or not a number."""
    return F.when(kind(f).rlike(_NUMBER), F.try_variant_get(f, "$", f"decimal({precision},{scale})"))


def as_int(f: Column) -> Column:
    """A JSON integer that fits in 32 bits; floats, strings and larger values give null."""
    return F.when(kind(f).rlike(_INTEGER), F.try_variant_get(f, "$", "int"))


def as_local_datetime(f: Column) -> Column:
    """An ISO-8601 date-time string without zone, as timestamp_ntz; anything else null."""
    text = as_string(f)
    return F.when(text.rlike(_LOCAL_DATETIME), text.try_cast("timestamp_ntz"))


def as_flag(f: Column) -> Column:
    """A JSON boolean: absent gives false, explicit null or any other type gives null."""
    return (F.when(f.isNull(), F.lit(False))
            .when(kind(f) == "BOOLEAN", F.try_variant_get(f, "$", "boolean")))


# How each of the eight trade fields is read from its VARIANT.
READERS = {
    "trade_id": as_string,
    "timestamp": as_local_datetime,
    "symbol": as_string,
    "price": lambda f: as_decimal(f, 10, 2),
    "volume": as_int,
    "trade_type": as_string,
    "total_value": lambda f: as_decimal(f, 15, 2),
    "is_anomaly": as_flag,
}
