"""JSON payloads: payment messages and stored geocoder replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.binding import bound
from cardlens.schema import NO_COUNTRY, RECORD_FIELDS, RECORD_SCHEMA

# A payload is one JSON object: it must open with '{' and nothing may follow it.
_OBJECT_START = r"^[ \t\r\n]*\{"
# Its only closing brace ends the text, so whatever well-formed object it opens with is all of it.
_ONE_CLOSING_BRACE = r"^[ \t\r\n]*\{[^}]*+\}[ \t\r\n]*\z"
# Where the country name sits in a reverse-geocoding reply.
REPLY_COUNTRY_PATH = "$.results[0].address_components[0].long_name"


def json_object(text: Column) -> Column:
    """The VARIANT of a text that is exactly one well-formed JSON object, else null.

    The JSON reader stops after the first value. So a text with several closing braces is put into an array
    in front of its own hash: only if it is one whole value is the hash the second element.
    An object in which a key repeats is ambiguous and counts as not well-formed.
    """
    mark = F.sha2(text, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    whole = lambda p: F.when(F.try_variant_get(p, "$[1]", "string") == mark, F.try_variant_get(p, "$[0]", "variant"))
    return F.when(text.rlike(_ONE_CLOSING_BRACE), F.try_parse_json(text)).when(text.rlike(_OBJECT_START), bound(pair, whole))


def is_json_object(text: Column) -> Column:
    """True when :func:`json_object` has a value."""
    return json_object(text).isNotNull()


# Instants need their own offset, so that the session's time zone plays no part.
_WITH_OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"
# The fields of a record with the JSON types that they have in the payload, taken out in one go.
_AS_WRITTEN = f"struct<{', '.join(f'{name} variant' for name in RECORD_FIELDS)}>"


def decode_record(value: Column) -> Column:
    """Typed payment record from a JSON payload; null when the payload is unreadable.

    Each field takes the same-named key. A missing key, JSON null or a value of the
    wrong JSON type (a quoted price, a fractional account number, a number for a name,
    a time without ``Z`` or offset) nulls that field only.
    """
    return bound(F.struct(*parsed_payload(value)), lambda payload: checked_record(payload["typed"], payload["written"]))


def parsed_payload(value: Column) -> tuple[Column, Column]:
    """``typed`` and ``written``: a payload's record fields as their types and as they stand there.

    All parsing of :func:`decode_record` is here. A table computes these two as columns of their own, which Spark
    compiles, and then takes :func:`checked_record` of them; inside one column's lambda it would interpret them.
    """
    return F.from_json(value, RECORD_SCHEMA).alias("typed"), F.try_variant_get(json_object(value), "$", _AS_WRITTEN).alias("written")


def checked_record(parsed: Column, written: Column) -> Column:
    """``parsed`` without the fields whose JSON type in ``written`` is another one; null if that is null."""
    fields = []
    for field in RECORD_SCHEMA.fields:
        is_text = _is_string(written[field.name])
        kind = field.dataType.typeName()
        if kind == "timestamp":
            fits = is_text & F.try_variant_get(written[field.name], "$", "string").rlike(_WITH_OFFSET)
        else:
            fits = is_text if kind == "string" else ~is_text
        fields.append(F.when(fits, parsed[field.name]).alias(field.name))
    return F.when(written.isNotNull(), F.struct(*fields))


def encode_record(record_cols: list[Column] | None = None) -> Column:
    """JSON text of a payment record built from the 11 record columns."""
    cols = record_cols or [F.col(name) for name in RECORD_FIELDS]
    return F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"})


def _is_string(variant: Column) -> Column:
    return F.schema_of_variant(variant) == F.lit("STRING")


def reply_country(body: Column) -> Column:
    """Country named by a stored geocoder reply, or ``N/A``.

    The name is the ``long_name`` of the first address component of the first
    result when the body is one JSON object and that value is a JSON string.
    """
    return bound(json_object(body), _named_country)


def _named_country(reply: Column) -> Column:
    name = F.try_variant_get(reply, REPLY_COUNTRY_PATH, "string")
    return F.coalesce(F.when(_is_string(F.try_variant_get(reply, REPLY_COUNTRY_PATH, "variant")), name), F.lit(NO_COUNTRY))


def reply_outcome(body: Column) -> Column:
    """Outcome of one stored reply: timeout, unreadable, country, no_result or error."""
    no_result = lambda reply: F.size(F.try_variant_get(reply, "$.results", "array<variant>")) == 0
    outcome = lambda reply: (
        F.when(reply.isNull(), F.lit("unreadable"))
        .when(_named_country(reply) != F.lit(NO_COUNTRY), F.lit("country"))
        .when(no_result(reply), F.lit("no_result"))
        .otherwise(F.lit("error"))
    )
    return F.when(body.isNull(), F.lit("timeout")).otherwise(bound(json_object(body), outcome))
