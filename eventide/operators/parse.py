"""Validating log lines and turning them into keyed, typed events.

A good line is ``{"time": <envelope epoch ms>, "data": {...}}`` whose payload
carries a ``uid`` of at least 8 characters.  Parsing is one permissive
``from_json`` per line, which keeps the fields it could convert and marks the
record corrupt otherwise; marked lines are checked again for being one JSON
object at all.  Further passes over a line, to find what follows its object and to tell a payload time
``123`` from ``"123"``, are made only where its braces and quotes leave a doubt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.keys import row_key
from eventide.functions.time import epoch_ms_to_date

# Characters stripped from both ends of a line before it is judged.
LINE_BLANKS = " \t\r\n"

# Reasons a line is rejected, in the order the checks run.
REJECT_REASONS = ("blank", "json", "time", "data", "uid")

# Shortest user id a row key can be built from.
MIN_UID_LENGTH = 8

# Payload fields of the typed event schema.
EVENT_FIELDS = ("type", "aid", "uid", "tid", "ip")

ENVELOPE_SCHEMA = "time long, data map<string,string>, _corrupt string"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ENVELOPE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", **STRICT_JSON}
PAYLOAD_TIME_SCHEMA = "data struct<time: long>"


def line_content(line: Column) -> Column:
    """The line without leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(line, F.lit(LINE_BLANKS))


def is_single_object(content: Column, env: Column) -> Column:
    """Whether nothing follows the object that was read from ``content`` as ``env``.

    The envelope and its payload end with a brace each.  So if the second brace ends the line, the object does
    too; other lines, such as those with nested objects, have their top-level values counted.
    """
    flat = env["_corrupt"].isNull() & env["data"].isNotNull() \
        & (F.octet_length(F.substring_index(content, "}", 2)) == F.octet_length(content) - 1)
    return flat | (F.coalesce(F.json_array_length(F.concat(F.lit("["), content, F.lit("]"))), F.lit(0)) == 1)


def payload_time(content: Column, env: Column) -> Column:
    """The payload's ``time`` if it is a JSON integer, for lines with an envelope time.

    The payload map has it as text.  That was a number if the same text stands nowhere in quotes; lines
    where it does, and those with escapes or further ``time`` keys, are parsed once more.
    """
    text = env["data"]["time"]
    plain = ~content.contains("\\") & (F.substring_index(content, '"time"', 3) == content) \
        & ~F.coalesce(content.contains(F.concat(F.lit('"'), text, F.lit('"'))), F.lit(False))
    return F.when(plain, text.try_cast("long")).otherwise(F.from_json(content, PAYLOAD_TIME_SCHEMA)["data"]["time"])


def parse_lines(df: DataFrame, value: str = "line") -> DataFrame:
    """Add ``log_time_ms``, ``data``, ``payload_time_ms`` and ``reason`` to each line.

    ``reason`` is NULL for a good line, otherwise the first failing check:
    ``blank`` (nothing but blanks), ``json`` (not one JSON object), ``time``
    (envelope time missing, null or not a JSON integer), ``data`` (payload missing,
    null or not an object) or ``uid`` (payload uid missing or under 8 characters).
    ``data`` maps each payload key with a non-null value to its text: strings
    unescaped, numbers and booleans as written (floats as their double value),
    nested objects and arrays as compact JSON.  ``payload_time_ms`` is the payload
    time when it is a JSON integer.  Rejected lines get NULL times and data.
    """
    staged = df.withColumn("_content", line_content(F.col(value))) \
        .withColumn("_env", F.from_json(F.col("_content"), ENVELOPE_SCHEMA, ENVELOPE_OPTIONS))
    content, env = F.col("_content"), F.col("_env")
    uid = env["data"]["uid"]
    reason = (
        F.when(content == "", F.lit("blank"))
        .when(~content.startswith("{") | ~is_single_object(content, env), F.lit("json"))
        .when(env["_corrupt"].isNotNull() & F.from_json(content, "map<string,string>", STRICT_JSON).isNull(), F.lit("json"))
        .when(env["time"].isNull(), F.lit("time"))
        .when(env["data"].isNull(), F.lit("data"))
        .when(uid.isNull() | (F.char_length(uid) < MIN_UID_LENGTH), F.lit("uid"))
    )
    good = F.col("reason").isNull()
    payload = F.map_filter(env["data"], lambda k, v: v.isNotNull())
    return (
        staged.withColumn("reason", reason)
        .withColumn("log_time_ms", F.when(good, env["time"]))
        .withColumn("data", F.when(good, payload))
        .withColumn("payload_time_ms", F.when(good, payload_time(content, env)))
        .drop("_content", "_env")
    )


def typed_events(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed event columns of good parsed lines.

    ``time_ms`` is the payload time, falling back to the envelope time; ``date``
    its calendar date in ``tz``; ``type``, ``aid``, ``uid``, ``tid`` and ``ip`` the
    payload values as text, empty or missing giving NULL.
    """
    time_ms = F.coalesce(F.col("payload_time_ms"), F.col("log_time_ms"))
    out = parsed.withColumn("time_ms", time_ms).withColumn("date", epoch_ms_to_date(time_ms, tz))
    for field in EVENT_FIELDS:
        out = out.withColumn(field, F.nullif(F.col("data")[field], F.lit("")))
    return out


def with_row_key(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``row_key`` and ``log_date`` (date of the envelope time) to good lines."""
    return parsed.withColumn("row_key", row_key(F.col("data")["uid"], F.col("log_time_ms"))) \
        .withColumn("log_date", epoch_ms_to_date(F.col("log_time_ms"), tz))
