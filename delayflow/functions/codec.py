"""Wire formats of the feeds, as column expressions.

Observation messages are flat JSON objects of 18 fields. Training messages are
``{"label": d, "features": {"values": [9 doubles]}}``. Decoding is lenient in
the way the producers' original JSON codec was: names are case-sensitive and
unknown names are ignored, numbers may arrive quoted, integral doubles such as
``3.0`` are accepted for integer fields, and absent or null numbers become 0
while absent or null strings stay null. A message is refused when its payload
is not one JSON object or a present field cannot take its type; the reason
column says which.

Each payload is parsed once by ``from_json`` into a struct of string fields:
Spark keeps a JSON string's content and the raw text of any other token, so
every type check afterwards is a cast of that text (a boolean, ``"x"`` or an
object does not cast to a number; ``"NaN"`` casts but is not finite). The
parser's corrupt-record column marks payloads that are not a JSON object.

Observations are first parsed right into their types, which takes a fraction
of that time. Only payloads that don't fit as they stand go through texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 18 observation fields in payload order, with their Spark types.
OBSERVATION_FIELDS = (
    ("month", "int"), ("dayOfWeek", "int"), ("hour", "int"), ("lastUpdateTime", "bigint"),
    ("routeId", "string"), ("tripId", "string"), ("stopId", "string"), ("vehicleModel", "string"),
    ("temperature", "double"), ("humidity", "double"), ("pressure", "double"), ("snow", "double"),
    ("rain", "double"), ("visibility", "double"), ("departureDiff", "double"), ("arrivalDiff", "double"),
    ("alert", "tinyint"), ("value", "double"),
)
OBSERVATION_FIELD_NAMES = tuple(name for name, _ in OBSERVATION_FIELDS)

# Inclusive value ranges of the integral field types.
INTEGRAL_RANGES = {
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
    "tinyint": (-128, 127),
}

NOT_JSON = "not_json"
BAD_VALUE = "bad_value"
NO_FEATURES = "no_features"
BAD_LENGTH = "bad_length"

CORRUPT = "_corrupt"
PARSED = "_j"
TYPED = "_t"
PLAIN = "_plain"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _text_struct(names) -> str:
    return ", ".join(f"`{n}` string" for n in names) + f", `{CORRUPT}` string"


def parse_object(payload: Column, names) -> Column:
    """from_json of a payload into a struct of the named fields as text, plus the corrupt-record column."""
    return F.from_json(payload, _text_struct(names), _PARSE_OPTIONS)


def parse_typed(payload: Column) -> Column:
    """from_json of an observation into its types. A tinyint is read as int, as the parser lets it overflow."""
    names = ", ".join(f"`{n}` {'int' if t == 'tinyint' else t}" for n, t in OBSERVATION_FIELDS)
    return F.from_json(payload, f"{names}, `{CORRUPT}` string", _PARSE_OPTIONS)


def is_plain(payload: Column, typed: Column) -> Column:
    """True when ``parse_typed`` read the payload in full: a flat object, nothing after it, every field of its type."""
    to_first_end = F.octet_length(F.substring_index(payload, "}", 1)) + 1
    flat = payload.startswith("{") & (to_first_end == F.octet_length(payload))
    plain = flat & typed.isNotNull() & typed.getField(CORRUPT).isNull()
    for name, spark_type in OBSERVATION_FIELDS:
        value = typed.getField(name)
        if spark_type == "double":
            plain = plain & F.coalesce(F.abs(value) < F.lit(float("inf")), F.lit(True))  # NaN is above infinity
        elif spark_type == "tinyint":
            plain = plain & F.coalesce(value.between(*INTEGRAL_RANGES[spark_type]), F.lit(True))
    return F.coalesce(plain, F.lit(False))


def plain_columns(typed: Column) -> list[Column]:
    """The 18 typed observation columns of a plain payload; absent or null numbers are 0."""
    return [typed.getField(name) if spark_type == "string" else
            F.coalesce(typed.getField(name), F.lit(0)).cast(spark_type) for name, spark_type in OBSERVATION_FIELDS]


def not_object(payload: Column, parsed: Column) -> Column:
    """True when the payload is null, empty, unparseable, not a JSON object, or has text after the object."""
    return (
        payload.isNull() | parsed.isNull() | parsed.getField(CORRUPT).isNotNull()
        | ~payload.rlike(r"\}[ \t\r\n]*$") | _more_than_one_value(payload)
    )


def _more_than_one_value(payload: Column) -> Column:
    """True when valid JSON is followed by more text, which the parser alone would pass over.

    Text with a single pair of braces, as nearly every message, needs no second look; other text is parsed again as
    the only element of a list.
    """
    elements = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", {"mode": "PERMISSIVE"})
    return F.when(payload.rlike(r"^[^{}]*\{[^{}]*\}[^{}]*$"), False).otherwise(F.coalesce(F.size(elements) != 1, F.lit(True)))


def _finite(d: Column) -> Column:
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def typed_field(text: Column, spark_type: str) -> tuple[Column, Column]:
    """(value, ok) of one field from its text; absent or null gives 0 (numbers) or null (strings)."""
    if spark_type == "string":
        return text, F.lit(True)
    d = text.try_cast("double")
    ok = _finite(d)
    if spark_type == "double":
        value = d
    else:
        lo, hi = INTEGRAL_RANGES[spark_type]
        ok = ok & ((d % F.lit(1.0)) == 0) & (d >= F.lit(float(lo))) & (d <= F.lit(float(hi)))
        if spark_type == "bigint":
            # Whole numbers written as digits are read exactly; other forms go through double.
            value = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint")).otherwise(d.try_cast("bigint"))
            ok = ok & value.isNotNull()
        else:
            value = d.try_cast(spark_type)
    missing = text.isNull()
    return F.when(missing, F.lit(0).cast(spark_type)).otherwise(value.cast(spark_type)), missing | ok


def observation_columns(parsed: Column) -> tuple[list[Column], Column]:
    """The 18 typed observation columns and a flag that every present field is valid."""
    values, ok_all = [], None
    for name, spark_type in OBSERVATION_FIELDS:
        value, ok = typed_field(parsed.getField(name), spark_type)
        values.append(value.alias(name))
        ok_all = ok if ok_all is None else ok_all & ok
    return values, ok_all


def observation_reason(is_not_object: Column, ok_all: Column) -> Column:
    """Null for an accepted observation, else the reason it is refused."""
    return F.when(is_not_object, F.lit(NOT_JSON)).when(~ok_all, F.lit(BAD_VALUE))


def training_columns(parsed: Column, is_not_object: Column) -> tuple[Column, Column, Column]:
    """(label, features, reason) of a parsed training payload; reason is null when accepted.

    Reasons, earliest wins: not_json, no_features (features or values absent or
    not a list), bad_length (not nine elements), bad_value (a label or element
    that is not a finite number or numeric string, or a null element).
    """
    label, label_ok = typed_field(parsed.getField("label"), "double")
    elements = F.from_json(parsed.getField("features"), "`values` array<string>").getField("values")
    doubles = F.transform(elements, lambda t: t.try_cast("double"))
    elements_ok = F.forall(doubles, lambda d: _finite(d))
    reason = (
        F.when(is_not_object, F.lit(NOT_JSON))
        .when(elements.isNull(), F.lit(NO_FEATURES))
        .when(F.size(elements) != 9, F.lit(BAD_LENGTH))
        .when(~(label_ok & elements_ok), F.lit(BAD_VALUE))
    )
    return label, doubles, reason


def payload_keys(payload: Column) -> Column:
    """Top-level keys of a JSON object payload (null when it is not one)."""
    return F.json_object_keys(payload)


REFINED_JSON_FIELDS = (
    "month", "dayOfWeek", "hour", "routeId", "stopId", "temperature", "humidity", "pressure",
    "snow", "rain", "visibility", "alert", "label",
)


def refined_json(cols: list[str] | None = None) -> Column:
    """One flat JSON object per refined row; null fields are omitted."""
    names = list(cols or REFINED_JSON_FIELDS)
    return F.to_json(F.struct(*[F.col(c) for c in names]))


def training_json(label: Column, features: Column) -> Column:
    """A labelled point as ``{"label": .., "features": {"values": [..]}}``."""
    return F.to_json(F.struct(label.cast("double").alias("label"),
                              F.struct(features.alias("values")).alias("features")))
