"""The ``transactions`` log: messages <-> enriched transaction records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxoscope.config import RANGE_COUNT, RANGE_SIZE, TOPIC
from utxoscope.functions.ranges import range_id
from utxoscope.schemas import ENRICHED, ENRICHED_COLUMNS


#: Fields that a node may not report; the log then holds them as null.
OPTIONAL = ("size", "vsize")

#: An id or address, in the record or elsewhere, that is not a JSON string.
NOT_TEXT = r'''"(?:tx_id|address)"\s*:\s*[^"\s]'''


def _legs_ok(c):
    return F.forall(c, lambda x: x.isNotNull() & x.getField("address").isNotNull()
                    & x.getField("amount").isNotNull() & x.getField("tx_id").isNotNull())


def _texts_ok(text):
    """Whether the record's own ids and addresses are JSON strings; the parser would
    turn any other value into one. Only suspicious messages are looked at closely."""
    record = F.try_parse_json(text)

    def kind(path):
        return F.schema_of_variant(F.variant_get(record, path, "variant"))

    def legs_ok(path):
        return (kind(path) == "ARRAY<VOID>") | (kind(path).contains("address: STRING") & kind(path).contains("tx_id: STRING"))

    strict = (kind("$.tx_id") == "STRING") & legs_ok("$.vins") & legs_ok("$.vouts")
    return F.when(text.rlike(NOT_TEXT), F.coalesce(strict, F.lit(False))).otherwise(True)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse every message; ``decoded`` is false, and ``r`` null, when the value is not
    a complete JSON object holding every field of the record with its type (a size the
    node did not report is held as null) and nothing after it. Other fields are ignored.

    The record leaves through a generator, so that filters on its fields are not moved
    below the parser, which would then run once for each."""
    text = F.col("value").cast("string")
    # the parser stops at the end of an object, so text after it shows only inside a wider one
    wrapped = F.from_json(F.concat(F.lit('{"r":['), text, F.lit('],"end":1}')),
                          T.StructType([T.StructField("r", T.ArrayType(ENRICHED)), T.StructField("end", T.IntegerType())]),
                          {"mode": "PERMISSIVE"})

    def checked(w):
        r = F.get(w["r"], F.lit(0))
        complete = (F.size(w["r"]) == 1) & w["end"].isNotNull() & _legs_ok(r["vins"]) & _legs_ok(r["vouts"])
        for name in ENRICHED_COLUMNS:
            held = r[name].isNotNull()
            if name in OPTIONAL:
                fields = F.from_json(text, "map<string,string>")
                held = F.when(held, True).otherwise(F.map_contains_key(fields, name) & fields[name].isNull())
            complete = complete & held
        return F.when(complete & _texts_ok(text), r)

    return messages.select("partition", "offset", "key", "value", F.explode_outer(F.transform(F.array(wrapped), checked)).alias("r")) \
        .withColumn("decoded", F.col("r").isNotNull())


def quarantined_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("decoded")).select(
        "partition", "offset", "key", F.lit("undecodable").alias("reason"), "value")


def read_transactions(messages: DataFrame) -> DataFrame:
    """Typed records, one per (block_height, tx_id); of several deliveries
    the one with the greatest (partition, offset) wins."""
    good = decode_messages(messages).where("decoded")
    w = Window.partitionBy("r.block_height", "r.tx_id").orderBy(
        F.col("partition").desc(), F.col("offset").desc())
    return (good.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(*[F.col(f"r.{c}").alias(c) for c in ENRICHED_COLUMNS]))


def read_transactions_with_position(messages: DataFrame) -> DataFrame:
    """Decoded records with their (partition, offset), not yet de-duplicated."""
    return decode_messages(messages).where("decoded").select(
        "partition", "offset", *[F.col(f"r.{c}").alias(c) for c in ENRICHED_COLUMNS])


def to_messages(records: DataFrame, topic: str = TOPIC, size: int = RANGE_SIZE,
                count: int = RANGE_COUNT) -> DataFrame:
    """One message per record: key tx_id, JSON value, partition by height
    range, timestamp = block time."""
    return records.select(
        F.lit(topic).alias("topic"),
        F.col("tx_id").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in ENRICHED_COLUMNS]), {"ignoreNullFields": "false"}).alias("value"),
        range_id(F.col("block_height"), size, count).cast("int").alias("partition"),
        F.timestamp_seconds("timestamp").alias("timestamp"))
