"""Writers for the output index, ledger, balances, graph, message log,
progress set and duplicate report.

All sinks are Parquet (or CSV for the report) under caller-given paths.
Versioned tables carry ``_version`` and are read through a latest-version
view, so a rewrite never needs an in-place update.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.functions.ranges import range_id
from utxoscope.operators.ledger import month_of

PARQUET_OPTIONS = {"compression": "zstd"}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_output_index(index: DataFrame, path: str, version: int | None = None,
                       partitions: int | None = None, mode: str = "append") -> None:
    """The index keyed by (tx_id, n) and ``txid-n``, clustered by outpoint so
    that lookups prune row groups; a Bloom filter on tx_id serves point reads."""
    df = index.withColumn("txid_vout", F.concat_ws("-", "tx_id", F.col("n").cast("string")))
    if version is not None:
        df = df.withColumn("_version", F.lit(version).cast("long"))
    elif "load_version" in df.columns:
        df = df.withColumn("_version", F.col("load_version"))
    df = (df.repartition(partitions, "tx_id", "n") if partitions else df.repartition("tx_id", "n"))
    (df.sortWithinPartitions("tx_id", "n").write.mode(mode)
     .option("parquet.bloom.filter.enabled#tx_id", "true")
     .options(**PARQUET_OPTIONS).parquet(path))


def write_ledger(blocks: DataFrame, transactions: DataFrame, inputs: DataFrame,
                 outputs: DataFrame, base: str, version: int, mode: str = "append") -> bool:
    """The four ledger tables: blocks and transactions partitioned by month
    of block time, input and output legs by height range, each sorted by
    its key. A large month or range is split over several tasks and files.
    Returns False, writing nothing, for an empty input."""
    if transactions.isEmpty():
        return False
    v = F.lit(version).cast("long")
    (blocks.withColumn("month", month_of(F.col("block_timestamp"))).withColumn("_version", v)
     .hint("rebalance", F.col("month")).sortWithinPartitions("month", "block_height")
     .write.mode(mode).partitionBy("month").options(**PARQUET_OPTIONS).parquet(os.path.join(base, "blocks")))
    (transactions.withColumn("month", month_of(F.col("block_timestamp"))).withColumn("_version", v)
     .hint("rebalance", F.col("month")).sortWithinPartitions("month", "block_height", "tx_index", "tx_id")
     .write.mode(mode).partitionBy("month").options(**PARQUET_OPTIONS)
     .parquet(os.path.join(base, "transactions")))
    for name, df, idx in (("inputs", inputs, "vin_index"), ("outputs", outputs, "vout_index")):
        (df.withColumn("height_range", range_id(F.col("block_height"))).withColumn("_version", v)
         .hint("rebalance", F.col("height_range")).sortWithinPartitions("height_range", "block_height", "tx_id", idx)
         .write.mode(mode).partitionBy("height_range").options(**PARQUET_OPTIONS)
         .parquet(os.path.join(base, name)))
    return True


def write_balances(changes: DataFrame, balances: DataFrame, base: str, version: int,
                   mode: str = "append") -> None:
    """Change log and balances by height range; a negative balance fails the
    write instead of being stored."""
    v = F.lit(version).cast("long")
    (changes.withColumn("height_range", range_id(F.col("block_height"))).withColumn("_version", v)
     .write.mode(mode).partitionBy("height_range").options(**PARQUET_OPTIONS)
     .parquet(os.path.join(base, "balance_changes")))
    checked = balances.withColumn(
        "balance", F.when(F.col("balance") >= 0, F.col("balance"))
        .otherwise(F.raise_error(F.concat(F.lit("negative balance for "), F.col("address")))))
    (checked.withColumn("height_range", range_id(F.col("block_height"))).withColumn("_version", v)
     .sortWithinPartitions("address", "block_height")
     .write.mode(mode).partitionBy("height_range").options(**PARQUET_OPTIONS)
     .parquet(os.path.join(base, "balance_address_blocks")))


def append_new_rows(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Appends the rows of ``df`` whose ``keys`` are not stored yet (null-safe
    comparison); returns the appended rows. Used for graph vertices, edges,
    the progress set and the duplicate report."""
    spark = df.sparkSession
    new = df.dropDuplicates(keys)
    if _exists(spark, path):
        old = spark.read.schema(df.schema).parquet(path).select(*keys)
        cond = None
        for k in keys:
            c = new[k].eqNullSafe(old[k])
            cond = c if cond is None else cond & c
        new = new.join(old, cond, "left_anti")
    new.write.mode("append").options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_duplicate_report(rows: DataFrame, path: str) -> int:
    """Appends report lines (CSV, header txid,first_height,duplicate_height)
    not already in the report; a rerun over the same blocks appends nothing.
    Each task writes its own part file with the header, so the report folder
    reads back as one table; a first report without repeats holds the header
    alone. Returns the number of lines appended."""
    spark = rows.sparkSession
    rows = rows.select("txid", "first_height", "duplicate_height")
    started = _exists(spark, path)
    if started:
        old = spark.read.schema(rows.schema).option("header", True).csv(path)
        rows = rows.join(old, ["txid", "first_height", "duplicate_height"], "left_anti")
    rows = rows.cache()
    n = rows.count()
    if n or not started:
        rows.write.mode("append").option("header", True).csv(path)
    rows.unpersist()
    return n


def append_messages(messages: DataFrame, path: str, base: int = 0) -> int:
    """Appends messages to a file-based log. Offsets are unique and increase
    within each partition (they need not be dense, as in a compacted topic).
    Returns the offset from which the new ones are numbered, at least ``base``."""
    spark = messages.sparkSession
    if _exists(spark, path):
        last = spark.read.parquet(path).agg(F.max("offset")).first()[0]
        base = base if last is None else max(base, last + 1)
    (messages.withColumn("offset", F.lit(base).cast("long") + F.monotonically_increasing_id())
     .select("topic", "partition", "offset", "key", "value", "timestamp")
     .write.mode("append").options(**PARQUET_OPTIONS).parquet(path))
    return base
