"""Jobs over the block documents and the outputs dump."""

from __future__ import annotations

import os
from calendar import timegm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.functions import addresses as A
from utxoscope.functions import ranges as RG
from utxoscope.operators import analytics as AN
from utxoscope.operators import audit as AU
from utxoscope.operators import blocks as B
from utxoscope.operators import enrich as E
from utxoscope.operators import peeling as PE
from utxoscope.operators import reorgs as RO
from utxoscope.operators import resolve as R
from utxoscope.operators import taint as TA
from utxoscope.operators.chain import BlockFrames
from utxoscope.operators.iterative import cut_lineage
from utxoscope.operators.ledger import month_of
from utxoscope.plans.common import block_frames, new_run
from utxoscope.sources import dump as D
from utxoscope.sources import sinks as S
from utxoscope.sources.blocks import scan_blocks_summary
from utxoscope.sources.tables import Tables
from utxoscope.sources.txlog import read_transactions, to_messages


def scan_blocks(spark: SparkSession, folder: str, lo: int | None = None,
                hi: int | None = None) -> DataFrame:
    return scan_blocks_summary(Tables(spark, folder).block_docs, lo, hi)


def block_headers(spark: SparkSession, folder: str) -> DataFrame:
    return B.block_headers(block_frames(spark, folder).blocks)


def reject_malformed(spark: SparkSession, folder: str) -> DataFrame:
    return B.reject_malformed(block_frames(spark, folder).elements)


def flatten_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return block_frames(spark, folder).transactions


def drop_known_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return B.drop_known_duplicates(block_frames(spark, folder).transactions) \
        .select("block_height", "tx_id", "tx_index", "is_coinbase")


def flatten_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return block_frames(spark, folder).inputs.drop("is_coinbase")


def flatten_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return block_frames(spark, folder).outputs


def to_satoshi(spark: SparkSession, folder: str) -> DataFrame:
    return B.to_satoshi_rows(block_frames(spark, folder).valid)


def attribute_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return block_frames(spark, folder).outputs.select("block_height", "tx_id", "pos", "address")


def pubkey_addresses(spark: SparkSession, folder: str) -> DataFrame:
    raw = B.raw_outputs(block_frames(spark, folder).valid)
    key = F.get(F.split(F.regexp_replace(F.coalesce(F.col("o.scriptPubKey.asm"), F.lit("")),
                                         r"^\s+", ""), r"\s+"), 0)
    return raw.where(F.col("o.scriptPubKey.type") == "pubkey") \
        .select("block_height", "tx_id", "pos", key.alias("key")) \
        .withColumn("address", A.pubkey_address(F.col("key")))


def pubkey_hash_addresses(spark: SparkSession, folder: str, mainnet: bool = True) -> DataFrame:
    raw = B.raw_outputs(block_frames(spark, folder).valid)
    return raw.where(F.col("o.scriptPubKey.type") == "pubkeyhash").select(
        "block_height", "tx_id", "pos",
        A.pubkey_hash_address(F.col("o.scriptPubKey.hex"), mainnet).alias("address"))


def script_hash_addresses(spark: SparkSession, folder: str, mainnet: bool = True) -> DataFrame:
    raw = B.raw_outputs(block_frames(spark, folder).valid)
    return raw.where(F.col("o.scriptPubKey.type").isin("scripthash", "multisig")).select(
        "block_height", "tx_id", "pos",
        A.script_hash_address(F.col("o.scriptPubKey.hex"), F.col("o.scriptPubKey.asm"), mainnet)
        .alias("address"))


def standard_outputs(spark: SparkSession, folder: str) -> DataFrame:
    raw = B.raw_outputs(block_frames(spark, folder).valid)
    typ = F.coalesce(F.col("o.scriptPubKey.type"), F.lit(""))
    kept = raw.where(~((typ == "nulldata") | typ.contains("nonstandard")))
    address, reason = A.standard_address(F.col("o.scriptPubKey"))
    return kept.select("block_height", "tx_id", "pos", address.alias("address")) \
        .withColumn("reason", F.when(F.col("address").isNull(), F.lit("no_address")))


def spent_outpoints(spark: SparkSession, folder: str) -> DataFrame:
    return block_frames(spark, folder).spent_outpoints


def scan_outputs_csv(spark: SparkSession, folder: str) -> DataFrame:
    return D.scan_outputs_csv(Tables(spark, folder).dump_lines)


def load_output_index(spark: SparkSession, folder: str) -> DataFrame:
    """Parses the dump, writes bad lines to a quarantine folder and the
    resolved index (keyed by tx_id and n, with its version) to the run folder."""
    lines = Tables(spark, folder).dump_lines
    parsed = D.parse_dump_lines(lines)
    run = new_run(spark, "load_output_index")
    D.quarantined_lines(parsed).write.mode("overwrite").parquet(os.path.join(run, "quarantine"))
    index = D.latest_outputs(D.index_versions(parsed))
    S.write_output_index(index, os.path.join(run, "output_index"))
    return spark.read.parquet(os.path.join(run, "output_index")).select(
        "tx_id", "n", "value", "address", "load_version")


def compact_output_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every version of every outpoint (the unresolved index), then
    compacts it into a new location and returns the compacted rows."""
    lines = Tables(spark, folder).dump_lines
    run = new_run(spark, "compact_output_index")
    versions = D.index_versions(D.parse_dump_lines(lines))
    raw_path = os.path.join(run, "index_v0")
    S.write_output_index(versions, raw_path)
    return compact_index(spark, raw_path, os.path.join(run, "index_v1"))


def compact_index(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrites the index at ``source`` with one row per outpoint (highest
    version, ties to the greatest line id) into ``target``. ``source`` stays
    readable until ``target`` is complete; compacting twice changes nothing."""
    stored = spark.read.parquet(source)
    if "line_id" not in stored.columns:
        stored = stored.withColumn("line_id", F.lit(0).cast("long"))
    compacted = D.latest_outputs(stored.select("tx_id", "n", "value", "address", "load_version", "line_id"))
    S.write_output_index(compacted, target, mode="overwrite")
    return spark.read.parquet(target).select("tx_id", "n", "value", "address", "load_version")


def lookup_outputs(spark: SparkSession, folder: str) -> DataFrame:
    bf = block_frames(spark, folder)
    return R.lookup_outputs(bf.index, bf.spent_outpoints)


def lookup_raw_transactions(spark: SparkSession, folder: str) -> DataFrame:
    bf = block_frames(spark, folder)
    missed = bf.spent_outpoints.join(bf.index.select("tx_id", "n"), ["tx_id", "n"], "left_anti") \
        .select("tx_id").distinct()
    docs = bf.valid.select("block_height", F.col("t.txid").alias("tx_id"),
                           F.transform("t.vout", lambda o: F.struct(o.getField("n").alias("n"),
                                                                    o.getField("value").alias("value")))
                           .alias("vout"))
    return docs.join(missed, "tx_id", "left_semi").select("block_height", "tx_id", "vout")


def resolve_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return block_frames(spark, folder).resolved.drop("created_height")


def unresolved_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return block_frames(spark, folder).resolved.where(F.col("resolved_from") == "unknown") \
        .select("block_height", "tx_id", "pos", "prev_tx_id", "prev_n")


def spend_age(spark: SparkSession, folder: str) -> DataFrame:
    return AN.spend_age(block_frames(spark, folder).resolved)


def index_block_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    bf = block_frames(spark, folder)
    return AU.index_block_mismatches(bf.index, bf.fallback_outputs)


def utxo_set(spark: SparkSession, folder: str, frames: BlockFrames | None = None) -> DataFrame:
    """``frames`` are those of the folder where a job has them already."""
    bf = frames or block_frames(spark, folder)
    return AN.utxo_set(bf.index, R.block_outputs(bf.kept_outputs), bf.spent_outpoints)


def coin_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Unspent value at each month's end by the month it dates from."""
    bf = block_frames(spark, folder)
    month = month_of(F.timestamp_seconds("time"))
    times = bf.block_docs.where("height IS NOT NULL").groupBy("height").agg(F.max_by("time", "hash").alias("time")) \
        .select(F.col("height").alias("block_height"), month.alias("month"))
    months = sorted(r[0] for r in times.select("month").distinct().collect())  # calendar months, however many blocks
    created = R.first_occurrence(bf.kept_transactions).withColumnRenamed("created_height", "block_height") \
        .join(times, "block_height").select("tx_id", F.col("month").alias("created_month"))
    spending = R.spending_inputs(bf.inputs).join(times, "block_height") \
        .select(F.col("prev_tx_id").alias("tx_id"), F.col("prev_n").alias("n"), "month")
    return AN.coin_cohorts(AN.known_outputs(bf.index, R.block_outputs(bf.kept_outputs)), created, spending, months)


def reconcile_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses whose receipts and spending do not lead to their unspent outputs."""
    with block_frames(spark, folder).shared() as bf:
        return cut_lineage(AU.unbalanced_addresses(bf.index, bf.kept_outputs, bf.legs, utxo_set(spark, folder, bf)))


def trace_taint(spark: SparkSession, folder: str) -> DataFrame:
    """Unspent outputs that hold money from the watched addresses."""
    bf = block_frames(spark, folder)
    watched = Tables(spark, folder).watch_addresses
    shares = TA.transaction_shares(*TA.spending_flows(bf.kept_resolved, bf.kept_transactions, watched))
    return TA.tainted_outputs(utxo_set(spark, folder), shares, watched)


def reorg_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that the losing ones of all rival documents held alone."""
    t = Tables(spark, folder)
    return RO.reorg_losses(RO.rival_transactions(t.block_docs.unionByName(t.rival_blocks)))


def peel_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Money that was passed on from transaction to transaction, paying out a part in each."""
    return PE.peel_chains(PE.peel_links(block_frames(spark, folder).kept))


def address_utxo_totals(spark: SparkSession, folder: str) -> DataFrame:
    return AN.address_utxo_totals(utxo_set(spark, folder))


def address_legs(spark: SparkSession, folder: str) -> DataFrame:
    return block_frames(spark, folder).legs.select(
        "block_height", "tx_id", "side", "address", "amount", "first_pos")


def transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    bf = block_frames(spark, folder)
    return E.transaction_totals(bf.kept_transactions, bf.legs)


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return block_frames(spark, folder).enriched


def enrich_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched records with the side outputs of the producer: the message
    log, the progress set and the quarantine of rejected transactions."""
    from utxoscope.operators import progress as P
    from utxoscope.sources.tables import Tables as _T

    bf = block_frames(spark, folder)
    run = new_run(spark, "enrich_blocks")
    enriched = bf.enriched
    B.reject_malformed(bf.elements).write.mode("overwrite").parquet(os.path.join(run, "quarantine"))
    S.append_messages(to_messages(enriched), os.path.join(run, "log"))
    heights = bf.blocks.select(F.col("height").alias("block_height"))
    progress = _T(spark, folder).indexed_heights
    S.append_new_rows(P.mark_indexed(heights, progress), os.path.join(run, "progress"),
                      ["block_height", "topic", "network"])
    return read_transactions(spark.read.parquet(os.path.join(run, "log")))


def publish_transactions(spark: SparkSession, folder: str) -> DataFrame:
    bf = block_frames(spark, folder)
    run = new_run(spark, "publish_transactions")
    path = os.path.join(run, "log")
    S.append_messages(to_messages(bf.enriched), path)
    return spark.read.parquet(path).select("topic", "key", "value", "partition", "timestamp")


def duplicate_txids(spark: SparkSession, folder: str, horizon: int | None = None) -> DataFrame:
    return AU.duplicate_txids(AU.txid_occurrences(block_frames(spark, folder).elements), horizon)


def audit_duplicate_txids(spark: SparkSession, folder: str) -> DataFrame:
    rows = duplicate_txids(spark, folder)
    report = os.path.join(new_run(spark, "audit_duplicate_txids"), "duplicates.csv")
    S.write_duplicate_report(rows, report)
    return spark.read.schema(AU.DUPLICATE_SCHEMA).option("header", True).csv(report)


def reorg_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Heights whose deliveries differ, each distinct document with its
    header, copies and whether scan_blocks ranks it first."""
    return AU.differing_deliveries(Tables(spark, folder).block_docs)


def chain_continuity(spark: SparkSession, folder: str) -> DataFrame:
    return AU.chain_continuity(block_frames(spark, folder).blocks)


def blocks_between(spark: SparkSession, folder: str, t0=None, t1=None) -> DataFrame:
    from utxoscope.operators.ledger import blocks_between as between

    headers = B.block_headers(block_frames(spark, folder).blocks)
    if t0 is None and t1 is None:
        months = [r[0] for r in headers.select(month_of("block_time").alias("m"))
                  .distinct().orderBy("m").limit(2).collect()]
        if len(months) < 2:
            return headers.limit(0).select("height", "hash", "block_time")
        year, month = int(months[1][:4]), int(months[1][4:])
        start = timegm((year, month, 1, 0, 0, 0))
        end = timegm((year + month // 12, month % 12 + 1, 1, 0, 0, 0))
        t0, t1 = F.timestamp_seconds(F.lit(start)), F.timestamp_micros(F.lit(end * 1_000_000 - 1))
    return between(headers, t0, t1)


def assign_height_ranges(spark: SparkSession, folder: str, size: int = RG.RANGE_SIZE,
                         count: int = RG.RANGE_COUNT) -> DataFrame:
    t = Tables(spark, folder)
    heights = t.block_docs.select(F.col("height")).unionByName(
        read_transactions(t.tx_log).select(F.col("block_height").alias("height"))) \
        .where(F.col("height").isNotNull()).distinct()
    rid = RG.range_id(F.col("height"), size, count)
    return heights.select(
        "height", rid.alias("range_id"), RG.range_lo(rid, size).alias("range_lo"),
        RG.range_hi(rid, size, count).alias("range_hi"),
        RG.align_down(F.col("height"), size).alias("aligned_down"),
        RG.align_up(F.col("height"), size).alias("aligned_up"))


def covering_ranges(spark: SparkSession, folder: str, size: int = RG.RANGE_SIZE,
                    count: int = RG.RANGE_COUNT) -> DataFrame:
    req = Tables(spark, folder).backfill_requests
    return req.select("request_id", F.explode(RG.covering_range_ids(
        F.col("start_height"), F.col("end_height"), size, count)).alias("range_id"))


def richest_addresses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Which k addresses hold the most after all block documents: inputs
    resolved, legs summed, guarded balances, top k by balance."""
    from utxoscope.operators import balances as BAL
    from utxoscope.operators.txlog_frames import LogFrames

    lf = LogFrames(records=block_frames(spark, folder).enriched)
    return BAL.top_balances(lf.guarded, k)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views under
# their own names). Tests compare the jobs above with these independent
# formulations. Address derivation needs RIPEMD-160, which the SQL engine
# lacks, so jobs that depend on it are checked by known-answer tests instead.
# ---------------------------------------------------------------------------

# De-duplicated blocks, their transaction elements and validity.
BLOCK_ELEMENTS_SQL = """
WITH blocks AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY height ORDER BY hash DESC, previousblockhash DESC,
                                 time DESC, nonce DESC) AS rn
    FROM block_docs WHERE height IS NOT NULL)
  WHERE rn = 1),
elems0 AS (
  SELECT height AS block_height, time AS block_time, unnest(tx) AS t,
         generate_subscripts(tx, 1) - 1 AS pos FROM blocks),
elems AS (
  SELECT *, CASE
      WHEN t IS NULL OR t.txid IS NULL THEN 'no_txid'
      WHEN t.vin IS NULL THEN 'no_vin'
      WHEN t.vout IS NULL THEN 'no_vout'
      WHEN len(list_filter(t.vout, lambda o: o IS NULL OR o.value IS NULL OR o.n IS NULL
                                        OR o.scriptPubKey IS NULL)) > 0 THEN 'bad_output'
    END AS reason,
    coalesce(len(t.vin) > 0 AND t.vin[len(t.vin)].coinbase IS NOT NULL, false) AS is_coinbase
  FROM elems0),
valid AS (SELECT * FROM elems WHERE reason IS NULL),
inputs AS (
  SELECT block_height, t.txid AS tx_id, is_coinbase, unnest(t.vin) AS i,
         generate_subscripts(t.vin, 1) - 1 AS pos FROM valid)
"""

SCAN_BLOCKS_SQL = BLOCK_ELEMENTS_SQL + """
SELECT height, hash, previousblockhash, time, CAST(coalesce(len(tx), 0) AS BIGINT) AS tx_count FROM blocks"""

BLOCK_HEADERS_SQL = BLOCK_ELEMENTS_SQL + """
SELECT height, hash, make_timestamp(time * 1000000) AS block_time,
       coalesce(previousblockhash, '') AS previous_hash, coalesce(nonce, 0) AS nonce,
       coalesce(difficulty, 0.0) AS difficulty
FROM blocks"""

REJECT_MALFORMED_SQL = BLOCK_ELEMENTS_SQL + """
SELECT block_height, CAST(pos AS BIGINT) AS pos, t.txid AS tx_id, reason FROM elems WHERE reason IS NOT NULL"""

FLATTEN_TRANSACTIONS_SQL = BLOCK_ELEMENTS_SQL + """
SELECT block_height, t.txid AS tx_id, CAST(coalesce(t."index", pos) AS BIGINT) AS tx_index,
       CAST(coalesce(CAST(t.fee AS DECIMAL(38, 8)) * 100000000, 0) AS BIGINT) AS node_fee, t.size AS size, t.vsize AS vsize,
       coalesce(t.weight, 0) AS weight, make_timestamp(coalesce(t.time, block_time) * 1000000) AS tx_time,
       is_coinbase
FROM valid"""

DROP_KNOWN_DUPLICATES_SQL = BLOCK_ELEMENTS_SQL + """
SELECT block_height, t.txid AS tx_id, CAST(coalesce(t."index", pos) AS BIGINT) AS tx_index, is_coinbase
FROM valid
WHERE NOT (t.txid IN ('d5d27987d2a3dfc724e359870c6644b40e497bdc0589a033220fe15429d88599',
                      'e3bf3d07d4b0375638d5f1db5255fe07ba2c4cb067cd81b84ee974b6585fb468')
           AND block_height IN (91812, 91722))"""

FLATTEN_INPUTS_SQL = BLOCK_ELEMENTS_SQL + """
SELECT block_height, tx_id, CAST(pos AS BIGINT) AS pos, i.txid AS prev_tx_id,
       coalesce(i.vout, 0) AS prev_n, coalesce(i.scriptSig.asm, '') AS script_asm,
       coalesce(i.sequence, 0) AS sequence, i.coinbase AS coinbase
FROM inputs"""

TO_SATOSHI_SQL = BLOCK_ELEMENTS_SQL + """
, outs AS (SELECT block_height, t.txid AS tx_id, unnest(t.vout) AS o,
                  generate_subscripts(t.vout, 1) - 1 AS pos FROM valid)
SELECT block_height, tx_id, CAST(pos AS BIGINT) AS pos, o.value AS value,
       CAST(CAST(o.value AS DECIMAL(38, 8)) * 100000000 AS BIGINT) AS satoshi
FROM outs WHERE o.value IS NOT NULL"""

SPENT_OUTPOINTS_SQL = BLOCK_ELEMENTS_SQL + """
SELECT i.txid AS tx_id, coalesce(i.vout, 0) AS n, count(*) AS times_spent
FROM inputs WHERE NOT is_coinbase AND i.txid IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_TXIDS_SQL = BLOCK_ELEMENTS_SQL + """
, occ AS (
  SELECT t.txid AS txid, block_height AS height,
         row_number() OVER (PARTITION BY t.txid ORDER BY block_height) AS rn,
         min(block_height) OVER (PARTITION BY t.txid) AS first_height
  FROM elems WHERE t.txid IS NOT NULL)
SELECT txid, first_height, height AS duplicate_height FROM occ WHERE rn > 1"""

CHAIN_CONTINUITY_SQL = BLOCK_ELEMENTS_SQL + """
SELECT b.height, b.previousblockhash, p.hash AS expected
FROM blocks b JOIN blocks p ON p.height = b.height - 1
WHERE b.previousblockhash IS NULL OR b.previousblockhash <> p.hash"""

# The outputs dump, parsed.
DUMP_FIELDS_SQL = """
WITH f AS (
  SELECT line_id, load_version, line,
         list_transform(string_split(line, ';'), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS f
  FROM dump_lines),
p AS (
  SELECT line_id, load_version,
         coalesce(len(f) >= 5 AND regexp_full_match(f[2], '[+-]?[0-9]+')
                  AND regexp_full_match(f[3], '[+-]?[0-9]+')
                  AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL,
                  false) AS ok, f
  FROM f)
"""

SCAN_OUTPUTS_CSV_SQL = DUMP_FIELDS_SQL + """
SELECT line_id, load_version, ok,
       CASE WHEN ok THEN f[1] END AS tx_id, CASE WHEN ok THEN CAST(f[2] AS BIGINT) END AS n,
       CASE WHEN ok THEN CAST(f[3] AS BIGINT) END AS value, CASE WHEN ok THEN f[4] END AS kind,
       CASE WHEN ok THEN f[5] END AS address
FROM p"""

LOAD_OUTPUT_INDEX_SQL = DUMP_FIELDS_SQL + """
SELECT tx_id, n, value, address, load_version FROM (
  SELECT f[1] AS tx_id, CAST(f[2] AS BIGINT) AS n, CAST(f[3] AS BIGINT) AS value, f[5] AS address,
         load_version, row_number() OVER (PARTITION BY f[1], CAST(f[2] AS BIGINT)
                                          ORDER BY load_version DESC, line_id DESC) AS rn
  FROM p WHERE ok)
WHERE rn = 1"""

COVERING_RANGES_SQL = """
SELECT request_id, r AS range_id FROM (
  SELECT request_id, unnest(generate_series(least(start_height // 52560, 38),
                                            CASE WHEN end_height IS NULL THEN 38
                                                 ELSE least(end_height // 52560, 38) END)) AS r
  FROM backfill_requests WHERE end_height IS NULL OR start_height <= end_height)"""

# Heights with more than one distinct document; the fingerprint is SHA-256 of
# the document as JSON, so only the other columns are compared here.
REORG_CANDIDATES_SQL = """
WITH d AS (
  SELECT height, hash, previousblockhash, "time", nonce, CAST(coalesce(len(tx), 0) AS BIGINT) AS tx_count,
         md5(CAST(b AS VARCHAR)) AS doc
  FROM block_docs b),
g AS (SELECT height, hash, previousblockhash, "time", nonce, tx_count, doc, count(*) AS copies
      FROM d GROUP BY ALL),
m AS (SELECT *, count(*) OVER (PARTITION BY height) AS docs,
             rank() OVER (PARTITION BY height ORDER BY hash DESC, previousblockhash DESC,
                                                  "time" DESC, nonce DESC) = 1 AS kept
      FROM g)
SELECT height, hash, previousblockhash, "time", nonce, tx_count, copies, kept FROM m WHERE docs > 1"""

# Inputs that spend, the newest index row per outpoint, and the outputs of the
# lowest-height valid transaction of each id, for the lookup jobs.
LOOKUP_SQL = BLOCK_ELEMENTS_SQL + DUMP_FIELDS_SQL.replace("WITH f AS", ", f AS", 1) + """
, idx AS (
  SELECT tx_id, n, value, address FROM (
    SELECT f[1] AS tx_id, CAST(f[2] AS BIGINT) AS n, CAST(f[3] AS BIGINT) AS value, f[5] AS address,
           row_number() OVER (PARTITION BY f[1], CAST(f[2] AS BIGINT)
                              ORDER BY load_version DESC, line_id DESC) AS rn
    FROM p WHERE ok)
  WHERE rn = 1),
req AS (
  SELECT block_height, tx_id, CAST(pos AS BIGINT) AS pos, i.txid AS prev_tx_id,
         coalesce(i.vout, 0) AS prev_n
  FROM inputs WHERE NOT is_coinbase AND i.txid IS NOT NULL),
outs AS (SELECT block_height, t.txid AS tx_id, unnest(t.vout) AS o FROM valid),
created AS (SELECT tx_id, min(block_height) AS created_height FROM outs GROUP BY tx_id),
bout AS (
  SELECT DISTINCT o.tx_id, o.o.n AS n, c.created_height
  FROM outs o JOIN created c ON c.tx_id = o.tx_id AND o.block_height = c.created_height)
"""

LOOKUP_OUTPUTS_SQL = LOOKUP_SQL + """
SELECT i.tx_id, i.n, i.address, i.value FROM idx i
WHERE EXISTS (SELECT 1 FROM req r WHERE r.prev_tx_id = i.tx_id AND r.prev_n = i.n)"""

UNRESOLVED_INPUTS_SQL = LOOKUP_SQL + """
SELECT block_height, tx_id, pos, prev_tx_id, prev_n FROM req r
WHERE NOT EXISTS (SELECT 1 FROM idx i WHERE i.tx_id = r.prev_tx_id AND i.n = r.prev_n)
  AND NOT EXISTS (SELECT 1 FROM bout b WHERE b.tx_id = r.prev_tx_id AND b.n = r.prev_n)"""

SPEND_AGE_SQL = LOOKUP_SQL + """
SELECT r.block_height, r.tx_id, r.pos, b.created_height, r.block_height - b.created_height AS age
FROM req r JOIN bout b ON b.tx_id = r.prev_tx_id AND b.n = r.prev_n
WHERE NOT EXISTS (SELECT 1 FROM idx i WHERE i.tx_id = r.prev_tx_id AND i.n = r.prev_n)"""

# Headers in the second calendar month in which blocks occur (times are whole
# seconds, so "before the next month" is "up to the month's last instant").
BLOCKS_BETWEEN_SQL = BLOCK_ELEMENTS_SQL + """
, h AS (SELECT height, hash, make_timestamp(time * 1000000) AS block_time FROM blocks),
months AS (SELECT DISTINCT date_trunc('month', block_time) AS m FROM h),
second AS (SELECT m FROM months ORDER BY m LIMIT 1 OFFSET 1)
SELECT height, hash, block_time FROM h, second
WHERE block_time >= second.m AND block_time < second.m + INTERVAL 1 MONTH"""

# Every valid transaction of both tables, and whether its document won its height.
REORG_LOSSES_SQL = """
WITH docs AS (SELECT height, hash, tx FROM block_docs UNION ALL SELECT height, hash, tx FROM rival_blocks),
el AS (SELECT height, hash = max(hash) OVER (PARTITION BY height) AS wins, unnest(tx) AS t FROM docs WHERE height IS NOT NULL),
ok AS (
  SELECT height, wins, t.txid AS tx_id, t.vin AS vin,
         list_sum([CAST(CAST(o.value AS DECIMAL(38, 8)) * 100000000 AS BIGINT) for o in t.vout]) AS amount,
         coalesce(t.vin[len(t.vin)].coinbase IS NOT NULL, false) AS is_coinbase
  FROM el WHERE t.txid IS NOT NULL AND t.vin IS NOT NULL AND t.vout IS NOT NULL
    AND len(list_filter(t.vout, lambda o: o IS NULL OR o.value IS NULL OR o.n IS NULL OR o.scriptPubKey IS NULL)) = 0),
spends AS (SELECT height, wins, tx_id, unnest(vin) AS i FROM ok),
lost AS (SELECT * FROM ok l WHERE NOT wins AND NOT EXISTS (SELECT 1 FROM ok w WHERE w.wins AND w.tx_id = l.tx_id))
SELECT height AS block_height, tx_id, CAST(max(coalesce(amount, 0)) AS BIGINT) AS amount, bool_or(is_coinbase) AS is_coinbase,
       (SELECT min(w.tx_id) FROM spends s JOIN spends w ON w.wins AND w.i.txid = s.i.txid AND coalesce(w.i.vout, 0) = coalesce(s.i.vout, 0)
        WHERE s.height = l.height AND s.tx_id = l.tx_id AND NOT s.wins) AS conflict_tx_id
FROM lost l GROUP BY height, tx_id"""

# Every output is listed at every month's end that finds it unspent.
COIN_COHORTS_SQL = LOOKUP_SQL + """
, times AS (SELECT height, strftime(make_timestamp(time * 1000000), '%Y%m') AS month FROM blocks),
kept AS (SELECT * FROM valid WHERE NOT (
  t.txid IN ('d5d27987d2a3dfc724e359870c6644b40e497bdc0589a033220fe15429d88599',
             'e3bf3d07d4b0375638d5f1db5255fe07ba2c4cb067cd81b84ee974b6585fb468') AND block_height IN (91812, 91722))),
born AS (SELECT t.txid AS tx_id, min(block_height) AS height FROM kept GROUP BY 1),
own AS (SELECT k.t.txid AS tx_id, unnest(k.t.vout) AS o FROM kept k JOIN born b ON b.tx_id = k.t.txid AND b.height = k.block_height),
coins AS (
  SELECT tx_id, n, value AS amount FROM idx UNION ALL
  SELECT tx_id, o.n, any_value(CAST(CAST(o.value AS DECIMAL(38, 8)) * 100000000 AS BIGINT)) FROM own
  WHERE NOT EXISTS (SELECT 1 FROM idx i WHERE i.tx_id = own.tx_id AND i.n = own.o.n) GROUP BY tx_id, o.n),
spent AS (SELECT prev_tx_id, prev_n, min(month) AS month FROM req JOIN times ON height = block_height GROUP BY ALL),
life AS (
  SELECT c.amount, t.month AS created_month, s.month AS spent_month FROM coins c
  LEFT JOIN born b ON b.tx_id = c.tx_id LEFT JOIN times t ON t.height = b.height
  LEFT JOIN spent s ON s.prev_tx_id = c.tx_id AND s.prev_n = c.n)
SELECT m.month, created_month, CAST(sum(amount) AS BIGINT) AS amount, count(*) AS outputs
FROM life JOIN (SELECT DISTINCT month FROM times) m
  ON coalesce(created_month <= m.month, true) AND coalesce(spent_month > m.month, true)
GROUP BY ALL"""
