"""Parse and serialize the JSON payload of click messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweir.schemas import EVENT_COLUMNS

# Event times are ISO 8601 with seconds. Spark's cast alone also accepts a bare year or time of day,
# and one such value in the future would advance the watermark and make subsequent events late.
TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?\z"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_suspect_text"


def decode_payload(value: Column) -> Column:
    """Decode message bytes to a string, or null if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_fields(text: Column, schema: str) -> Column:
    """Parse top-level JSON fields into a struct. Missing or type-mismatched fields are null."""
    options = {**_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    return F.from_json(text, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", options)


def is_well_formed(parsed: Column) -> Column:
    """Check whether a `parse_fields` result came from a single valid JSON object.

    The parser flags both syntax errors and type mismatches as corrupt, so the few flagged records
    are reparsed as a string map to distinguish the two.
    """
    corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
    string_map = F.from_json(corrupt_record, "map<string, string>", _JSON_OPTIONS)
    return parsed.isNotNull() & (corrupt_record.isNull() | string_map.isNotNull())


def parse_all_fields(text: Column) -> Column:
    """Parse all top-level fields into a variant map, or null if `text` is not one JSON object."""
    return F.from_json(text, "map<string, variant>", _JSON_OPTIONS)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, text, list or object."""
    type_name = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (
        F.when(type_name == "VOID", "null")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "STRING", "text")
        .when(type_name.startswith("ARRAY"), "list")
        .when(type_name.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 string into a UTC timestamp, or null if it is invalid."""
    return F.when(
        text.rlike(TIME_PATTERN), text.try_cast("timestamp").cast("timestamp_ntz")
    )


def encode_event() -> Column:
    """Serialize the event columns as strict JSON, omitting null fields."""
    return F.to_json(F.struct(*EVENT_COLUMNS), {"timestampNTZFormat": TIME_FORMAT})
