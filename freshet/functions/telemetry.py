"""Telemetry columns and the parser for raw space-separated reading lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating settings and sensors of one reading, in file order.
SETTINGS = ["setting1", "setting2", "setting3"]
SENSORS = [f"s{i}" for i in range(1, 22)]
FEATURES = SETTINGS + SENSORS
# Order of values inside one window step: settings, the raw cycle, sensors.
STEP_ORDER = SETTINGS + ["cycle"] + SENSORS
READING_COLUMNS = ["unit_id", "cycle"] + FEATURES

WINDOW_LENGTH = 25
FAILURE_HORIZON = 30

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def line_tokens(payload: Column) -> Column:
    """Tokens of a line: trim spaces, tabs, CR and LF at both ends, split on white space runs."""
    trimmed = F.regexp_replace(payload, _EDGE_SPACE, "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def line_problem(tokens: Column) -> Column:
    """Why a tokenized line is not a reading, or null when it is one.

    A reading has exactly 26 tokens: unit and cycle as integers, then 24 finite
    decimal numbers (settings and sensors).  ``nan``, ``inf`` and words fail.
    """
    n = F.size(tokens)
    ints_ok = F.forall(F.slice(tokens, 1, 2), lambda t: t.rlike(_INTEGER))
    nums_ok = F.forall(F.slice(tokens, 3, 24), lambda t: t.rlike(_DECIMAL) & (F.abs(t.try_cast("double")) < float("inf")))
    ids_fit = tokens[0].try_cast("bigint").isNotNull() & tokens[1].try_cast("bigint").isNotNull()
    return (
        F.when(n != 26, F.concat(F.lit("expected 26 fields, got "), n.cast("string")))
        .when(~ints_ok, F.lit("unit or cycle is not an integer"))
        .when(~ids_fit, F.lit("unit or cycle out of range"))
        .when(~nums_ok, F.lit("a setting or sensor is not a finite number"))
    )


def reading_values(tokens: Column) -> list[Column]:
    """unit_id, cycle and the 24 features (unnamed, in READING_COLUMNS order) from a valid line's tokens."""
    return [tokens[0].cast("bigint"), tokens[1].cast("bigint")] + [tokens[i + 2].cast("double") for i in range(len(FEATURES))]


def reading_columns(tokens: Column) -> list[Column]:
    """unit_id, cycle and the 24 features from the tokens of a valid line."""
    return [v.alias(n) for v, n in zip(reading_values(tokens), READING_COLUMNS)]


def format_reading(unit_id: Column, cycle: Column, features: list[Column]) -> Column:
    """A reading as one space-separated line; a null value is an empty field."""
    parts = [unit_id.cast("string"), cycle.cast("string")]
    parts += [F.coalesce(c.cast("string"), F.lit("")) for c in features]
    return F.concat_ws(" ", *parts)


def parse_reading_line(line: Column) -> list[Column]:
    """Read back a line written by :func:`format_reading`: single-space fields, empty is null."""
    fields = F.split(line, " ")
    cols = [F.nullif(fields[0], F.lit("")).try_cast("bigint").alias("unit_id"),
            F.nullif(fields[1], F.lit("")).try_cast("bigint").alias("cycle")]
    cols += [F.nullif(fields[i + 2], F.lit("")).try_cast("double").alias(name) for i, name in enumerate(FEATURES)]
    return cols
