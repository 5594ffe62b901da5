"""Parsing raw log lines, classifying rejects and flattening events.

A line is parsed once with ``from_json`` against a schema whose leaves are all text,
so a JSON number keeps its digits and nothing is lost to a type mismatch. Validation
rules are one ordered ``reject_reason`` expression; every other step (flattening,
event properties, identifier tags, the filters) reads the same parsed struct, and
Catalyst prunes the parse to the fields a query uses.

Reject reasons, first match wins:

``malformed_json``
    not exactly one JSON object (empty, truncated, an array); surrounding white space
    such as a trailing carriage return is allowed.
``missing_section``
    ``event``, ``user``, ``user.phone``, ``user.app`` or ``user.loc`` absent, null or
    not an object.
``bad_timestamp``
    ``timestamp`` absent, or neither an integer JSON number nor text made of an
    optional sign and digits.
``no_identifier``
    uid, imei, uuid, mac, androidId, imsi joined with every ``null`` substring removed
    is blank; deviceId does not count.
``missing_key_field``
    ``eventid`` or ``user.sessionId`` (exact key) blank or absent.
``bad_coordinates``
    a coordinate absent, null, or neither a number nor decimal text or ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loghaven import schemas
from loghaven.functions.text import any_identifier, is_blank, usable_tag

REJECT_REASONS = ("malformed_json", "missing_section", "bad_timestamp", "no_identifier",
                  "missing_key_field", "bad_coordinates")

# Strict JSON: no single quotes and no bare NaN/Infinity tokens.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*\z"
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

DOC = "doc"


def parse_lines(lines: DataFrame, line_col: str = "line", schema: StructType = schemas.LOG_LINE_JSON) -> DataFrame:
    """Add the parsed struct ``doc`` and the flag ``is_object`` to each line. ``schema`` can be a part of the
    whole one: other fields are then skipped instead of being built."""
    doc = F.from_json(F.col(line_col), schema, JSON_OPTIONS)
    # The struct comes out of a one-row generator rather than a projection. Catalyst
    # pushes filters through projections by inlining their expressions, which would
    # re-parse the line once per predicate that reads the struct (filters share no
    # common subexpressions); a filter on a generator's output stays above it, so each
    # line is parsed exactly once.
    parsed = lines.select("*", F.inline(F.array(F.struct(doc.alias(DOC)))))
    # The parser stops after the first object of a line. Put in brackets, the line must be
    # an array of exactly one element; that scan builds no values.
    single = F.json_array_length(F.concat(F.lit("["), F.col(line_col), F.lit("]"))) == 1
    line = F.col(line_col)
    # Nearly every line has no white space around it; the pattern is left for the others.
    shaped = (line.startswith("{") & line.endswith("}")) | line.rlike(_OBJECT_SHAPE)
    is_object = (F.col(DOC).isNotNull()
                 & F.coalesce(shaped, F.lit(False))
                 & F.coalesce(single, F.lit(False)))
    return parsed.withColumn("is_object", is_object)


def _d(path: str) -> Column:
    return F.col(f"{DOC}.{path}")


def last_value_wins(event: Column) -> Column:
    """A parsed JSON object as a map without repeated keys: of a key's values the last one stays,
    whatever the session's setting for repeated map keys."""
    entries = F.map_entries(event)
    last = F.filter(entries, lambda x, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)),
                                                    lambda y: y["key"] == x["key"]))
    unique = F.size(F.array_distinct(F.map_keys(event))) == F.size(event)
    return F.when(event.isNull() | unique, event).otherwise(F.map_from_entries(last))


def field(name: str) -> Column:
    """The raw text leaf for a flat column name."""
    if name == "event":
        return last_value_wins(_d(name))
    if name in ("eventid", "timestamp"):
        return _d(name)
    if name in ("uid", "sessionId"):
        return _d(f"user.{name}")
    for section, names in (("phone", schemas.PHONE_FIELDS), ("app", schemas.APP_FIELDS),
                           ("loc", schemas.LOC_FIELDS)):
        if name in names:
            return _d(f"user.{section}.{name}")
    raise KeyError(name)


def is_integer_text(c: Column) -> Column:
    return F.coalesce(c.rlike(_INTEGER_TEXT), F.lit(False))


def is_decimal_text(c: Column) -> Column:
    return F.coalesce(c.rlike(_DECIMAL_TEXT) | (c == F.lit("NaN")), F.lit(False))


def missing_section() -> Column:
    return (_d("event").isNull() | _d("user").isNull() | _d("user.phone").isNull()
            | _d("user.app").isNull() | _d("user.loc").isNull())


def reject_reason() -> Column:
    """The first reject reason of a parsed line, or null when it is valid."""
    ids = [field(n) for n in schemas.ANY_ID_FIELDS]
    return (F.when(~F.col("is_object"), F.lit("malformed_json"))
            .when(missing_section(), F.lit("missing_section"))
            .when(~is_integer_text(field("timestamp")), F.lit("bad_timestamp"))
            .when(~any_identifier(ids), F.lit("no_identifier"))
            .when(is_blank(field("eventid")) | is_blank(field("sessionId")),
                  F.lit("missing_key_field"))
            .when(~(is_decimal_text(field("longitude")) & is_decimal_text(field("latitude"))),
                  F.lit("bad_coordinates")))


def classify_rejects(lines: DataFrame) -> DataFrame:
    """Every line with ``reject_reason`` (null when valid), repeats kept."""
    return (parse_lines(lines)
            .select("dt", "channel", "line", reject_reason().alias("reject_reason")))


def _flat_columns() -> list[Column]:
    cols = []
    for name in schemas.FLAT_COLUMNS:
        c = field(name)
        if name in ("longitude", "latitude"):
            c = F.when(is_decimal_text(c), c.try_cast("double"))
        elif name == "timestamp":
            c = F.when(is_integer_text(c), c.try_cast("bigint"))
        cols.append(c.alias(name))
    return cols


def parsed_events(lines: DataFrame) -> DataFrame:
    """Parsed lines that are JSON objects with all sections: ``dt``, ``channel``, the 25
    flat columns and ``reject_reason`` (null when valid)."""
    parsed = parse_lines(lines)
    keep = F.col("is_object") & ~missing_section()
    return (parsed.where(keep)
            .select("dt", "channel", *_flat_columns(), reject_reason().alias("reject_reason")))


def flatten_app_log(lines: DataFrame) -> DataFrame:
    """Typed flat columns of every line that is an object with all sections; rejects for
    other reasons stay. Leaves keep their text; coordinates and timestamp are typed."""
    return parsed_events(lines).drop("reject_reason")


def valid_events(lines: DataFrame) -> DataFrame:
    """Flat columns of the lines that pass every validation rule."""
    return parsed_events(lines).where(F.col("reject_reason").isNull()).drop("reject_reason")


def drop_malformed(lines: DataFrame) -> DataFrame:
    """The raw lines that parse, carry every section, a valid timestamp and numeric
    coordinates; lines lacking identifiers or key fields still pass."""
    blocking = ("malformed_json", "missing_section", "bad_timestamp", "bad_coordinates")
    reasons = classify_rejects(lines)
    return (reasons.where(F.col("reject_reason").isNull()
                          | ~F.col("reject_reason").isin(*blocking))
            .select("dt", "channel", "line"))


def require_any_id(events: DataFrame, fields=schemas.ANY_ID_FIELDS) -> DataFrame:
    """Events with at least one usable identifier among ``fields``."""
    return events.where(any_identifier(list(fields)))


def require_key_fields(events: DataFrame) -> DataFrame:
    """Events with an event map and non-blank ``eventid`` and ``sessionId``."""
    return events.where(F.col("event").isNotNull() & ~is_blank("eventid") & ~is_blank("sessionId"))


def extract_event_properties(lines: DataFrame) -> DataFrame:
    """One row per (line occurrence, event key) with the value as text.

    ``line_no`` numbers the lines within the input in a fixed way for the job (the
    position of the line in its scan partition); values that are numbers, booleans,
    objects or arrays are compact JSON text; JSON null gives null.
    """
    numbered = lines.withColumn("line_no", F.monotonically_increasing_id())
    parsed = parse_lines(numbered)
    objects = parsed.where(F.col("is_object") & _d("event").isNotNull())
    return (objects.select("dt", "channel", "line_no",
                           F.explode(field("event")).alias("key", "value")))


def id_tags(fields=schemas.TAG_FIELDS, ignore: tuple[str, ...] = ("null",)) -> Column:
    """Usable identifier values of a parsed line in field order, each listed once."""
    values = F.array(*[field(n) for n in fields])
    kept = F.filter(values, lambda v: usable_tag(v, ignore))
    return F.array_distinct(kept)


def extract_id_tags(lines: DataFrame, fields=schemas.TAG_FIELDS,
                    ignore: tuple[str, ...] = ("null",)) -> DataFrame:
    """Each line that is a JSON object with its identifier tags; no other validation."""
    known = set(fields) <= set(schemas.TAG_FIELDS)
    parsed = parse_lines(lines, schema=schemas.IDENTIFIER_JSON if known else schemas.LOG_LINE_JSON)
    return (parsed.where(F.col("is_object"))
            .select("dt", "channel", "line", id_tags(fields, ignore).alias("tags")))
