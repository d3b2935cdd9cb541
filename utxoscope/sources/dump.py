"""The headerless ``;`` outputs dump and the output index built from it.

Line format: ``txid;n;value_satoshi;script_kind;address``. Fields are trimmed
of white space; field 3 is informational and fields after the fifth are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_INT = r"^[+-]?[0-9]+$"


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def read_dump_file(spark: SparkSession, path: str, load_version: int) -> DataFrame:
    """A raw dump file as (line_id, load_version, line) rows. Line ids are
    unique within this read."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(load_version).cast("long").alias("load_version"),
        F.col("value").alias("line"))


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Every line typed, with ``ok`` false (and NULL typed fields) when it has
    fewer than five fields or a non-integer n or value. No de-duplication."""
    f = F.transform(F.split(F.col("line"), ";", -1), _trim_ws)
    n_txt, v_txt = F.get(f, 1), F.get(f, 2)
    n_val, v_val = n_txt.try_cast("long"), v_txt.try_cast("long")
    ok = (F.size(f) >= 5) & n_txt.rlike(_INT) & v_txt.rlike(_INT) & n_val.isNotNull() & v_val.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    reason = (F.when(F.col("line").isNull() | (F.size(f) < 5), F.lit("too_few_fields"))
              .when(~ok, F.lit("not_an_integer")))
    return lines.select(
        "line_id", "load_version", ok.alias("ok"),
        F.when(ok, F.get(f, 0)).alias("tx_id"),
        F.when(ok, n_val).alias("n"),
        F.when(ok, v_val).alias("value"),
        F.when(ok, F.get(f, 3)).alias("kind"),
        F.when(ok, F.get(f, 4)).alias("address"),
        reason.alias("reason"), "line")


def scan_outputs_csv(lines: DataFrame) -> DataFrame:
    return parse_dump_lines(lines).select(
        "line_id", "load_version", "ok", "tx_id", "n", "value", "kind", "address")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("ok")).select("line_id", "load_version", "reason", "line")


def index_versions(parsed: DataFrame) -> DataFrame:
    """The unresolved index: every well-formed line is one version of its
    outpoint (tx_id, n)."""
    return parsed.where("ok").select("tx_id", "n", "value", "address", "load_version", "line_id")


def latest_outputs(versions: DataFrame) -> DataFrame:
    """One row per outpoint: highest load_version, ties to the greatest
    line_id. Planned as a top-1 window with a partial limit before the
    shuffle on (tx_id, n)."""
    w = Window.partitionBy("tx_id", "n").orderBy(F.col("load_version").desc(), F.col("line_id").desc())
    return (versions.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("tx_id", "n", "value", "address", "load_version"))


def load_output_index(lines: DataFrame) -> DataFrame:
    return latest_outputs(index_versions(parse_dump_lines(lines)))
