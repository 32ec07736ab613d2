"""Typing payloads against a schema without failing: mistyped values are rescued."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.parse import computed_once, null_tokens, typed
from paddock.tables import spread

# Schema of rescued-data typing of a race result payload.
RESCUE_SCHEMA = {
    "resultId": "bigint", "raceId": "bigint", "driverId": "bigint", "constructorId": "bigint",
    "grid": "int", "position": "int", "positionOrder": "int", "laps": "int", "points": "double", "time": "string",
}

# A number outside strings, after any strings and other characters since the last match.
NUMBER_TOKEN = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
NUMBER = r"^-?[0-9][0-9.eE+-]*$"


def with_literals(df: DataFrame, keep: list[str], json_col: str, fields: list[str]) -> DataFrame:
    """``keep`` columns and payload fields as text, numbers as they were written: 5.50 stays 5.50, 1e3 stays 1e3.

    Parsing rewrites numbers but not strings, so numbers are read from a copy of the
    payload in which they are quoted.
    """
    quoted = F.regexp_replace(json_col, NUMBER_TOKEN, '$1"$2"')
    schema = ", ".join(f"`{f}` string" for f in fields)
    parsed = df.select(*keep, computed_once(F.from_json(json_col, schema).alias("__read"), F.from_json(quoted, schema).alias("__written")))

    def text(field: str) -> Column:
        read, written = F.col("__read").getField(field), F.col("__written").getField(field)
        return null_tokens(F.when(read.rlike(NUMBER) & written.rlike(NUMBER), written).otherwise(read))

    return parsed.select(*keep, computed_once(*[text(f).alias(f) for f in fields]))


def type_with_rescue(df: DataFrame, schema: dict[str, str] = RESCUE_SCHEMA, json_col: str = "raw_json",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields plus ``_rescued_data``: a JSON object of every present value that failed its type.

    Only rows whose payload is a JSON object are typed. NULL tokens, JSON
    null and missing keys give NULL and are not rescued.
    """
    objects = spread(df.where(F.json_object_keys(F.col(json_col)).isNotNull()))
    text = with_literals(objects, list(keep), json_col, list(schema))
    typed_cols = {f: typed(F.col(f), t) for f, t in schema.items()}
    out = text.select(*keep, *[F.col(f).alias(f"__text_{f}") for f in schema], *[typed_cols[f].alias(f) for f in schema])
    # to_json drops NULL fields, so only the values that failed their type remain.
    failed = F.struct(*[F.when(F.col(f"__text_{f}").isNotNull() & F.col(f).isNull(), F.col(f"__text_{f}")).alias(f) for f in schema])
    rescued = F.nullif(F.to_json(failed), F.lit("{}"))
    return out.withColumn("_rescued_data", rescued).drop(*[f"__text_{f}" for f in schema])
