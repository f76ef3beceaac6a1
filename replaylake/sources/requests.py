"""Read pending requests from the journal and parse their JSON payloads against the declared schema."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    from_json,
    get,
    is_variant_null,
    json_object_keys,
    lit,
    md5,
    schema_of_variant,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from replaylake.functions.rules import any_of, default_value, null_as_false
from replaylake.sources.schema import INTEGER, TIME, Field
from replaylake.sources.snapshots import Snapshot

REQUEST_ORDER = ("requested_at", "request_id")

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"


def turn() -> Column:
    """Return a struct sort key for the order in which requests are applied."""
    return struct(*REQUEST_ORDER)


def latest_first() -> list[Column]:
    return [desc(column) for column in REQUEST_ORDER]


def get_requests_by_kind(site: Snapshot, *kinds: str) -> DataFrame:
    return site["site_requests"].filter(col("kind").isin(*kinds))


def get_requested_ids(site: Snapshot, kind: str, id_column: str) -> DataFrame:
    """Return the distinct non-null ids referenced by requests of the given kind."""
    return (
        get_requests_by_kind(site, kind)
        .select(id_column)
        .filter(col(id_column).isNotNull())
        .distinct()
    )


def ids_to_requests(ids: DataFrame, id_column: str) -> DataFrame:
    """Convert caller-supplied ids to request rows with a null `request_id`."""
    return ids.select(
        lit(None).cast("long").alias("request_id"), col(id_column).cast("long")
    )


def given(name: str) -> Column:
    """Check whether the payload contains a key, even with an explicit null. Requires `parse_payloads` output."""
    return array_contains("given", name)


def parse_payloads(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace `payload` with one typed column per field, a `given` array of the keys present, and a `malformed` flag.

    A valid payload is a single JSON object in which each of `fields` appears at most once, as null or as the column's
    type: a string, an integer, or a valid date with an optional time of day. Other keys are ignored.
    """
    members = col("members")
    field_names = [field.name for field in fields]
    present_keys = F.filter(
        json_object_keys("payload"), lambda key: key.isin(field_names)
    )
    parsed = requests.withColumns(
        {
            "members": _parse_json_object(col("payload"), field_names),
            "given": present_keys,
        }
    )
    typed = parsed.withColumns(
        {field.name: _cast_json_value(members[field.name], field) for field in fields}
    )
    has_invalid_value = any_of(
        given(name)
        & col(name).isNull()
        & ~null_as_false(is_variant_null(members[name]))
        for name in field_names
    )
    has_unique_keys = null_as_false(size("given") == size(array_distinct("given")))
    return typed.withColumns(
        {
            "given": coalesce("given", array()),
            "malformed": members.isNull() | ~has_unique_keys | has_invalid_value,
        }
    ).drop("payload", "members")


def parse_insert_payloads(
    requests: DataFrame, fields: Sequence[Field], now: datetime
) -> DataFrame:
    """Run `parse_payloads` for inserts, applying column defaults to omitted keys and preserving explicit nulls."""
    defaults = {
        field.name: when(given(field.name), col(field.name)).otherwise(
            default_value(field, now)
        )
        for field in fields
        if field.default
    }
    return parse_payloads(requests, fields).withColumns(defaults).drop("given")


def _parse_json_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields of a JSON object, or return null if the text is not exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with a sentinel holding the text's MD5 digest, and is accepted only if the sentinel parses as the second element.
    """
    digest = md5(text)
    schema = ArrayType(
        StructType(
            [StructField(name, VariantType()) for name in (*field_names, "own digest")]
        )
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(
        concat(lit("["), text, lit(',{"own digest":"'), digest, lit('"}]')),
        schema,
        strict_options,
    )
    return when(
        get(parsed, 1)["own digest"].try_cast("string") == digest, get(parsed, 0)
    )


def _cast_json_value(value: Column, field: Field) -> Column:
    """Cast a JSON value to the field's type, or return null if its type or format does not match."""
    json_type = schema_of_variant(value)
    if field.type == INTEGER:
        return when(json_type == "BIGINT", value.try_cast(INTEGER))
    text = when(json_type == "STRING", value.cast("string"))
    return (
        when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))
        if field.type == TIME
        else text
    )
