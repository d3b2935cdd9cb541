"""Block documents: reading and de-duplicating repeated deliveries."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxoscope.operators.iterative import cut_lineage
from utxoscope.schemas import BLOCK


def read_block_json(spark: SparkSession, path: str) -> DataFrame:
    """Verbose block documents stored as JSON lines, read with the explicit
    schema so that amounts stay ``decimal(16,8)``."""
    return spark.read.schema(BLOCK).json(path)


def decode_block_texts(texts: DataFrame) -> DataFrame:
    """(value, block) for every text in the column ``value``: the typed document, or null
    where the text is not one complete JSON object. Amounts go from the digits straight to
    decimals. Unknown fields are ignored; a missing field is null."""
    # the parser stops at the end of an object, so text after it shows only inside a wider one
    wide = T.StructType([T.StructField("docs", T.ArrayType(BLOCK)), T.StructField("end", T.IntegerType())])
    text = F.trim(F.col("value").cast("string"))

    def whole(w):
        return F.when(text.startswith("{") & (F.size(w["docs"]) == 1) & w["end"].isNotNull(), F.get(w["docs"], F.lit(0)))

    parsed = F.from_json(F.concat(F.lit('{"docs":['), text, F.lit('],"end":1}')), wide)
    return texts.select("value", F.explode_outer(F.transform(F.array(parsed), whole)).alias("block"))


#: What decides between documents that differ at one height, most important first.
PREFERENCE = ("hash", "previousblockhash", "time", "nonce")

#: The most positions of surplus documents that are sent to every executor.
MOST_SURPLUS = 1_000_000


def _best_first(*by: str) -> Window:
    return Window.partitionBy("height").orderBy(*[F.col(c).desc_nulls_last() for c in (*PREFERENCE, *by)])


def _surplus(docs: DataFrame) -> DataFrame | None:
    """(file, row) of every document that another one at its height supersedes, found
    without reading any transaction; None if ``docs`` do not come straight from files."""
    try:
        places = docs.select("height", *PREFERENCE, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:
        return None
    return places.withColumn("rank", F.row_number().over(_best_first("file", "row"))).where("rank > 1").select("file", "row")


def _best(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_rn", F.row_number().over(_best_first())).where("_rn = 1").drop("_rn")


def scan_blocks(block_docs: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """One document per height in ``[lo, hi]`` (both inclusive, both optional).

    Exact repeats count once; when a height has documents that differ, the
    one with the greatest hash wins. The height predicate reaches the Parquet
    scan. Documents in files are read where they lie: a first pass over their
    headers finds the surplus ones, which the scan then leaves out. Of documents
    from elsewhere only those at heights with several are sorted. Only if there are
    very many of these are all documents sorted by height.
    """
    df = block_docs
    if lo is not None:
        df = df.where(F.col("height") >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col("height") <= F.lit(hi))
    df = df.where(F.col("height").isNotNull())
    surplus = _surplus(df)
    if surplus is not None:
        surplus = cut_lineage(surplus)
        if surplus.count() <= MOST_SURPLUS:
            here = (F.col("_metadata.file_path") == F.col("_file")) & (F.col("_metadata.row_index") == F.col("_row"))
            return df.join(F.broadcast(surplus.toDF("_file", "_row")), here, "left_anti")
        return _best(df)
    repeated = cut_lineage(df.groupBy("height").count().where("count > 1").select("height"))
    heights = repeated.count()
    if not heights:
        return df
    if heights > MOST_SURPLUS:
        return _best(df)
    few = F.broadcast(repeated)
    return df.join(few, "height", "left_anti").select(*df.columns).unionByName(_best(df.join(few, "height", "left_semi").select(*df.columns)))


def scan_blocks_summary(block_docs: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """The headers of ``scan_blocks`` with the number of transactions, counted
    before documents are compared so that no transaction is shuffled."""
    counted = block_docs.withColumn("tx_count", F.coalesce(F.size("tx"), F.lit(0)).cast("long")).drop("tx")
    return scan_blocks(counted, lo, hi).select("height", "hash", "previousblockhash", "time", "tx_count")
