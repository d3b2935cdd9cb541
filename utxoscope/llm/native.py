"""Column helpers for operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row however often
    ``body`` uses it (also inside lambdas over arrays)."""
    return F.transform(F.array(value), body)[0]


def word_array(text: Column) -> Column:
    """The words of a text in order (runs of ASCII digits and letters and
    non-ASCII characters) in lower case; null gives none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` as an array of
    (start, end, match), in code points with the end exclusive. The lengths of
    the pieces between the matches place each match exactly."""
    span = "array<struct<start:int,end:int,match:string>>"

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        return F.when(x["match"].isNull(), acc).otherwise(F.struct(end.alias("at"), F.concat(
            acc["out"], F.array(F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match")))).alias("out")))

    return F.aggregate(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")),
        F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("out")), add)["out"]
