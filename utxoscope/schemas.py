"""Explicit schemas for every input and the enriched transaction record."""

from pyspark.sql import types as T

SCRIPT_PUB_KEY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("asm", T.StringType()),
    T.StructField("hex", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("addresses", T.ArrayType(T.StringType())),
])

VIN = T.StructType([
    T.StructField("coinbase", T.StringType()),
    T.StructField("txid", T.StringType()),
    T.StructField("vout", T.LongType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("scriptSig", T.StructType([T.StructField("asm", T.StringType())])),
])

VOUT = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("value", T.DecimalType(16, 8)),
    T.StructField("scriptPubKey", SCRIPT_PUB_KEY),
])

RAW_TX = T.StructType([
    T.StructField("txid", T.StringType()),
    T.StructField("index", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("fee", T.DecimalType(16, 8)),
    T.StructField("size", T.LongType()),
    T.StructField("vsize", T.LongType()),
    T.StructField("weight", T.LongType()),
    T.StructField("vin", T.ArrayType(VIN)),
    T.StructField("vout", T.ArrayType(VOUT)),
])

# One verbose block document (as returned by a node's getblock with
# verbosity 2), one per row.
BLOCK = T.StructType([
    T.StructField("height", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("previousblockhash", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("difficulty", T.DoubleType()),
    T.StructField("tx", T.ArrayType(RAW_TX)),
])

LEG = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("tx_id", T.StringType()),
])

# The enriched transaction: inputs resolved, both sides summed per address.
ENRICHED = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("tx_index", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("block_height", T.LongType()),
    T.StructField("is_coinbase", T.BooleanType()),
    T.StructField("in_total_amount", T.LongType()),
    T.StructField("out_total_amount", T.LongType()),
    T.StructField("vins", T.ArrayType(LEG)),
    T.StructField("vouts", T.ArrayType(LEG)),
    T.StructField("size", T.LongType()),
    T.StructField("vsize", T.LongType()),
    T.StructField("weight", T.LongType()),
])

ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

# A message of the transaction log.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

DUMP_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("load_version", T.LongType()),
    T.StructField("line", T.StringType()),
])

PROGRESS = T.StructType([
    T.StructField("block_height", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("network", T.StringType()),
])
