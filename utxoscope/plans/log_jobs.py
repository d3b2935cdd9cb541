"""Jobs over the transaction log: ledger, balances, graph and analytics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.operators import analytics as AN
from utxoscope.operators import audit as AU
from utxoscope.operators import balances as BAL
from utxoscope.operators import clusters as CL
from utxoscope.operators import communities as CO
from utxoscope.operators import graph as G
from utxoscope.operators import ledger as L
from utxoscope.operators import lots as LO
from utxoscope.operators import pagerank as PR
from utxoscope.operators import reach as RE
from utxoscope.operators.iterative import cut_lineage
from utxoscope.plans.common import log_frames, log_height_span, new_run, scalar
from utxoscope.sources import sinks as S
from utxoscope.sources.tables import Tables
from utxoscope.sources.txlog import decode_messages, quarantined_messages
from utxoscope.schemas import ENRICHED_COLUMNS


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records; undecodable messages go to a quarantine folder."""
    lf = log_frames(spark, folder)
    run = new_run(spark, "read_transactions")
    quarantined_messages(decode_messages(lf.messages)).write.mode("overwrite") \
        .parquet(os.path.join(run, "quarantine"))
    return lf.records.select(*ENRICHED_COLUMNS)


def transaction_facts(spark: SparkSession, folder: str) -> DataFrame:
    return log_frames(spark, folder).facts


def input_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.input_rows(log_frames(spark, folder).records)


def output_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.output_rows(log_frames(spark, folder).records)


def block_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return L.block_dimension(log_frames(spark, folder).records)


def index_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the log into the four ledger tables and returns the stored
    transactions table."""
    lf = log_frames(spark, folder)
    run = new_run(spark, "index_ledger")
    quarantined_messages(decode_messages(lf.messages)).write.mode("overwrite") \
        .parquet(os.path.join(run, "quarantine"))
    recs = lf.records
    base = os.path.join(run, "ledger")
    wrote = S.write_ledger(L.block_dimension(recs), L.transaction_facts(recs), L.input_rows(recs),
                           L.output_rows(recs), base, version=1)
    if not wrote:
        return lf.facts.limit(0)
    return spark.read.parquet(os.path.join(base, "transactions")).select(*L.TRANSACTION_COLUMNS)


def transactions_by_time(spark: SparkSession, folder: str, t0=None, t1=None) -> DataFrame:
    """The time-ordered view, also written sorted in monthly partitions."""
    df = L.transactions_by_time(log_frames(spark, folder).facts, t0, t1)
    run = new_run(spark, "transactions_by_time")
    (df.repartitionByRange("block_timestamp", "block_height", "tx_index", "tx_id")
     .sortWithinPartitions("block_timestamp", "block_height", "tx_index", "tx_id")
     .write.mode("overwrite").partitionBy("month").parquet(os.path.join(run, "by_time")))
    return df


def find_transactions(spark: SparkSession, folder: str, ids=None, height=None, time=None,
                      fee=(10_000, 20_000), out_total=None) -> DataFrame:
    if height is None:
        lo, hi = log_height_span(log_frames(spark, folder).records)
        if lo is not None:
            height = (lo, lo + (hi - lo) // 2)
    facts = log_frames(spark, folder, *(height or ())).facts
    return L.find_transactions(facts, ids, height, time, fee, out_total)


def balance_changes(spark: SparkSession, folder: str) -> DataFrame:
    return log_frames(spark, folder).changes


def block_net_changes(spark: SparkSession, folder: str) -> DataFrame:
    return log_frames(spark, folder).net


def running_balances(spark: SparkSession, folder: str) -> DataFrame:
    return log_frames(spark, folder).running


def guarded_balances(spark: SparkSession, folder: str) -> DataFrame:
    return log_frames(spark, folder).guarded


def track_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Guarded balances, written with the full change log by height range."""
    lf = log_frames(spark, folder)
    base = os.path.join(new_run(spark, "track_balances"), "balances")
    S.write_balances(lf.changes, lf.guarded, base, version=1)
    return spark.read.schema(lf.guarded.schema).parquet(os.path.join(base, "balance_address_blocks")) \
        .select("address", "block_height", "balance")


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return BAL.latest_version(Tables(spark, folder).balance_state)


def incremental_balances(spark: SparkSession, folder: str) -> DataFrame:
    lf = log_frames(spark, folder)
    stored = BAL.latest_version(Tables(spark, folder).balance_state)
    return BAL.incremental_balances(lf.net, stored)


def latest_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Only the changes of watched addresses are netted and summed."""
    watch = Tables(spark, folder).watch_addresses
    changes = log_frames(spark, folder).changes.join(watch.select("address").distinct(), "address", "left_semi")
    return BAL.latest_balances(watch, BAL.guarded_balances(BAL.block_net_changes(changes)))


def top_balances(spark: SparkSession, folder: str, k: int = 10, height=None, lo=None,
                 hi=None) -> DataFrame:
    """By default as of the log's greatest height: every guarded row comes
    from the log, so that bound admits all rows and needs no pass of its own."""
    lf = log_frames(spark, folder)
    return BAL.top_balances(lf.guarded, k, height, lo, hi)


def month_end_heights(facts: DataFrame) -> list[int]:
    """The greatest height of each calendar month of block time: one value per
    month the data spans, so a short list whatever the size of the log."""
    rows = facts.groupBy(L.month_of(F.col("block_timestamp"))).agg(F.max("block_height")).collect()
    return sorted(r[1] for r in rows)


def address_balance_at(spark: SparkSession, folder: str, heights=None) -> DataFrame:
    """Guarded balance of every address at each snapshot height (by default
    the last height of every month), from its first active block on."""
    lf = log_frames(spark, folder)
    if heights is None:
        heights = month_end_heights(lf.facts)
    return BAL.balances_at(lf.guarded, heights)


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    recs = log_frames(spark, folder).records
    return AN.address_history(Tables(spark, folder).watch_addresses, L.input_rows(recs), L.output_rows(recs))


def address_activity(spark: SparkSession, folder: str) -> DataFrame:
    return AN.address_activity(log_frames(spark, folder).changes)


def block_fee_stats(spark: SparkSession, folder: str) -> DataFrame:
    return AN.block_fee_stats(log_frames(spark, folder).facts)


def _changes_month(lf) -> DataFrame:
    return AN.changes_by_month(BAL.balance_changes(lf.records, extra=("timestamp",)))


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    lf = log_frames(spark, folder)
    return AN.monthly_activity(lf.facts, _changes_month(lf))


def fee_rate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return AN.fee_rate_histogram(log_frames(spark, folder).facts)


def approx_monthly_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return AN.approx_monthly_active_addresses(_changes_month(log_frames(spark, folder)))


def approx_fee_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return AN.approx_fee_rate_quantiles(log_frames(spark, folder).facts)


def large_transfers(spark: SparkSession, folder: str, min_amount: int = 10 ** 10) -> DataFrame:
    return AN.large_transfers(log_frames(spark, folder).records, min_amount)


def coinbase_rewards_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return AN.coinbase_rewards_by_month(_changes_month(log_frames(spark, folder)))


def negative_fee_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return AU.negative_fee_transactions(log_frames(spark, folder).records)


def supply_by_height(spark: SparkSession, folder: str) -> DataFrame:
    return AN.supply_by_height(log_frames(spark, folder).records)


def address_flow_edges(spark: SparkSession, folder: str) -> DataFrame:
    return log_frames(spark, folder).flow_edges


def transfer_edges(spark: SparkSession, folder: str, one_sided: bool = False) -> DataFrame:
    return G.transfer_edges(log_frames(spark, folder).records, one_sided)


def transaction_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return G.transaction_vertices(log_frames(spark, folder).records)


def touched_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return G.touched_addresses(log_frames(spark, folder).records)


def flows_between(spark: SparkSession, folder: str, lo=None, hi=None,
                  last_n: int | None = None) -> DataFrame:
    if last_n is not None:
        hi = scalar(log_frames(spark, folder).records.agg(F.max("block_height")))
        lo = None if hi is None else hi - last_n + 1
    return G.flows_between(log_frames(spark, folder, lo, hi).flow_edges, lo, hi)


def build_money_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the graph and merges it into a (new) graph store: vertices
    unique per id, only missing vertices and edges appended."""
    recs = log_frames(spark, folder).records
    store = os.path.join(new_run(spark, "build_money_flow"), "graph")
    merge_graph(recs, store)
    return spark.read.parquet(os.path.join(store, "edges")).select("kind", "src", "dst", "amount",
                                                                   "block_height")


def merge_graph(records: DataFrame, store: str) -> None:
    """Appends to the graph store at ``store`` only what it lacks."""
    S.append_new_rows(G.transaction_vertices(records), os.path.join(store, "transaction_vertices"),
                      ["tx_id"])
    S.append_new_rows(G.touched_addresses(records), os.path.join(store, "address_vertices"), ["address"])
    S.append_new_rows(G.all_edges(records), os.path.join(store, "edges"),
                      ["kind", "src", "dst", "amount", "block_height"])


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    recs = log_frames(spark, folder).records
    return CL.cluster_sizes(cut_lineage(CL.cluster_labels(G.touched_addresses(recs),
                                                          CL.common_input_links(recs))))


def cluster_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly value moved between common-input clusters."""
    recs = log_frames(spark, folder).records
    labels = cut_lineage(CL.cluster_labels(G.touched_addresses(recs), CL.common_input_links(recs)))
    return CL.cluster_flows(recs, labels)


def downstream_reach(spark: SparkSession, folder: str, max_hops: int = 3) -> DataFrame:
    return RE.downstream_reach(Tables(spark, folder).watch_addresses, log_frames(spark, folder).records, max_hops)


def address_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return PR.pagerank(PR.payment_graph(log_frames(spark, folder).flow_edges))


def flow_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of addresses that trade mostly among themselves."""
    return CO.communities(PR.payment_graph(log_frames(spark, folder).flow_edges))


def match_lots(spark: SparkSession, folder: str) -> DataFrame:
    """When each address received what it spends, first in, first out."""
    return LO.match_lots(log_frames(spark, folder).net)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views under
# their own names). Tests compare the jobs above with these independent
# formulations.
# ---------------------------------------------------------------------------

# The decoded, de-duplicated log records.
LOG_RECORDS_SQL = """
WITH msg AS (
  SELECT partition, "offset", CAST(value AS VARCHAR) AS v FROM tx_log WHERE json_valid(value)),
typed AS (
  SELECT partition, "offset", json_transform(v::JSON, '{"tx_id":"VARCHAR","tx_index":"BIGINT",
    "timestamp":"BIGINT","block_height":"BIGINT","is_coinbase":"BOOLEAN","in_total_amount":"BIGINT",
    "out_total_amount":"BIGINT","vins":[{"address":"VARCHAR","amount":"BIGINT","tx_id":"VARCHAR"}],
    "vouts":[{"address":"VARCHAR","amount":"BIGINT","tx_id":"VARCHAR"}],"size":"BIGINT",
    "vsize":"BIGINT","weight":"BIGINT"}') AS r FROM msg),
ok AS (
  SELECT partition, "offset", r.* FROM typed
  WHERE r.tx_id IS NOT NULL AND r.tx_index IS NOT NULL AND r.timestamp IS NOT NULL
    AND r.block_height IS NOT NULL AND r.is_coinbase IS NOT NULL AND r.in_total_amount IS NOT NULL
    AND r.out_total_amount IS NOT NULL AND r.vins IS NOT NULL AND r.vouts IS NOT NULL
    AND r.size IS NOT NULL AND r.vsize IS NOT NULL AND r.weight IS NOT NULL),
rec AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY block_height, tx_id
                                 ORDER BY partition DESC, "offset" DESC) AS rn FROM ok)
  WHERE rn = 1),
legs0 AS (
  SELECT block_height, tx_id, tx_index, is_coinbase, timestamp, 'in' AS side,
         unnest(vins) AS l, generate_subscripts(vins, 1) - 1 AS pos FROM rec
  UNION ALL
  SELECT block_height, tx_id, tx_index, is_coinbase, timestamp, 'out',
         unnest(vouts), generate_subscripts(vouts, 1) - 1 FROM rec),
legs AS (
  SELECT block_height, tx_id, tx_index, is_coinbase, timestamp, side, CAST(pos AS BIGINT) AS pos,
         l.address AS address, l.amount AS amount FROM legs0),
changes AS (
  SELECT address, block_height, tx_id, tx_index,
         CASE WHEN side = 'out' AND is_coinbase THEN 'coinbase' ELSE 'transfer' END AS event,
         CASE WHEN side = 'in' THEN -amount ELSE amount END AS balance_delta, timestamp
  FROM legs WHERE side = 'out' OR NOT is_coinbase),
facts AS (
  SELECT block_height, make_timestamp(timestamp * 1000000) AS block_timestamp, tx_id, tx_index,
         is_coinbase, in_total_amount, out_total_amount,
         CASE WHEN is_coinbase THEN 0 ELSE in_total_amount - out_total_amount END AS fee_amount,
         size, vsize, weight
  FROM rec)
"""

TRANSACTION_FACTS_SQL = LOG_RECORDS_SQL + "SELECT * FROM facts"

READ_TRANSACTIONS_SQL = LOG_RECORDS_SQL + """
SELECT tx_id, tx_index, timestamp, block_height, is_coinbase, in_total_amount, out_total_amount,
       vins, vouts, size, vsize, weight FROM rec"""

TRANSACTIONS_BY_TIME_SQL = LOG_RECORDS_SQL + "SELECT *, strftime(block_timestamp, '%Y%m') AS month FROM facts"

# Fee in [10000, 20000] and height in the lower half of the log's span.
FIND_TRANSACTIONS_SQL = LOG_RECORDS_SQL + """
, span AS (SELECT min(block_height) AS lo, max(block_height) AS hi FROM rec)
SELECT f.* FROM facts f, span
WHERE f.fee_amount BETWEEN 10000 AND 20000 AND f.block_height BETWEEN span.lo AND span.lo + (span.hi - span.lo) // 2"""

# Ranges of 52560 heights, 39 of them, the last open-ended.
ASSIGN_HEIGHT_RANGES_SQL = LOG_RECORDS_SQL + """
, hs AS (SELECT height AS h FROM block_docs WHERE height IS NOT NULL UNION SELECT block_height FROM rec)
SELECT h AS height, least(h // 52560, 38) AS range_id, least(h // 52560, 38) * 52560 AS range_lo,
       CASE WHEN h // 52560 >= 38 THEN NULL ELSE (h // 52560 + 1) * 52560 - 1 END AS range_hi,
       (h // 52560) * 52560 AS aligned_down, (h // 52560 + 1) * 52560 AS aligned_up
FROM hs"""

INPUT_ROWS_SQL = LOG_RECORDS_SQL + """
SELECT tx_id, pos AS vin_index, block_height, address, amount FROM legs WHERE side = 'in'"""

OUTPUT_ROWS_SQL = LOG_RECORDS_SQL + """
SELECT tx_id, pos AS vout_index, block_height, address, amount FROM legs WHERE side = 'out'"""

BLOCK_DIMENSION_SQL = LOG_RECORDS_SQL + """
SELECT block_height, make_timestamp(arg_min(timestamp, (tx_index, tx_id)) * 1000000) AS block_timestamp
FROM rec GROUP BY block_height"""

BALANCE_CHANGES_SQL = LOG_RECORDS_SQL + """
SELECT address, block_height, tx_id, tx_index, event, balance_delta FROM changes"""

BLOCK_NET_CHANGES_SQL = LOG_RECORDS_SQL + """
SELECT address, block_height, CAST(sum(balance_delta) AS BIGINT) AS net FROM changes GROUP BY ALL"""

RUNNING_BALANCES_SQL = LOG_RECORDS_SQL + """
, net AS (SELECT address, block_height, sum(balance_delta) AS net FROM changes GROUP BY ALL)
SELECT address, block_height,
       CAST(sum(net) OVER (PARTITION BY address ORDER BY block_height) AS BIGINT) AS balance
FROM net"""

# The guard as a recursive walk over each address's blocks in height order.
GUARDED_BALANCES_SQL = LOG_RECORDS_SQL.replace("WITH msg", "WITH RECURSIVE msg", 1) + """
, net AS (
  SELECT address, block_height, sum(balance_delta) AS net,
         row_number() OVER (PARTITION BY address ORDER BY block_height) AS i
  FROM changes GROUP BY address, block_height),
walk AS (
  SELECT n.address, n.i, n.block_height,
         CASE WHEN n.net >= 0 THEN n.net ELSE 0 END AS b, n.net >= 0 AS accepted
  FROM net n WHERE n.i = 1
  UNION ALL
  SELECT n.address, n.i, n.block_height,
         CASE WHEN w.b + n.net >= 0 THEN w.b + n.net ELSE w.b END,
         w.b + n.net >= 0
  FROM walk w JOIN net n ON n.address = w.address AND n.i = w.i + 1)
SELECT address, block_height, CAST(b AS BIGINT) AS balance FROM walk WHERE accepted"""

# The guarded rows as a view g(address, block_height, balance).
GUARDED_ROWS_SQL = GUARDED_BALANCES_SQL.rsplit("SELECT address", 1)[0] + """
, g AS (SELECT address, block_height, CAST(b AS BIGINT) AS balance FROM walk WHERE accepted)"""

TOP_BALANCES_SQL = GUARDED_ROWS_SQL + """
, latest AS (SELECT address, arg_max(balance, block_height) AS balance, max(block_height) AS block_height
             FROM g GROUP BY address),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY balance DESC, address) AS BIGINT) AS rank, *
           FROM latest)
SELECT rank, address, balance, block_height FROM ranked WHERE rank <= 10"""

LATEST_BALANCES_SQL = GUARDED_ROWS_SQL + """
, hit AS (
  SELECT w.address, w.as_of_height, max(g.block_height) AS height,
         arg_max(g.balance, g.block_height) AS balance
  FROM watch_addresses w JOIN g ON g.address = w.address
   AND (w.as_of_height IS NULL OR g.block_height <= w.as_of_height)
  GROUP BY w.address, w.as_of_height)
SELECT w.address, w.as_of_height, h.height, h.balance
FROM watch_addresses w LEFT JOIN hit h ON h.address = w.address
 AND h.as_of_height IS NOT DISTINCT FROM w.as_of_height"""

# The guard walk started from the stored seed instead of 0.
INCREMENTAL_BALANCES_SQL = LOG_RECORDS_SQL.replace("WITH msg", "WITH RECURSIVE msg", 1) + """
, st AS (
  SELECT address, block_height, balance FROM (
    SELECT *, row_number() OVER (PARTITION BY address, block_height
                                 ORDER BY _version DESC, balance DESC) AS rn FROM balance_state)
  WHERE rn = 1),
net AS (
  SELECT address, block_height, sum(balance_delta) AS net,
         row_number() OVER (PARTITION BY address ORDER BY block_height) AS i
  FROM changes GROUP BY address, block_height),
seed AS (
  SELECT n.address, coalesce((SELECT arg_max(st.balance, st.block_height) FROM st
                              WHERE st.address = n.address AND st.block_height < n.block_height), 0) AS s
  FROM net n WHERE n.i = 1),
walk AS (
  SELECT n.address, n.i, n.block_height,
         CASE WHEN s.s + n.net >= 0 THEN s.s + n.net ELSE s.s END AS b, s.s + n.net >= 0 AS accepted
  FROM net n JOIN seed s ON s.address = n.address WHERE n.i = 1
  UNION ALL
  SELECT n.address, n.i, n.block_height,
         CASE WHEN w.b + n.net >= 0 THEN w.b + n.net ELSE w.b END,
         w.b + n.net >= 0
  FROM walk w JOIN net n ON n.address = w.address AND n.i = w.i + 1)
SELECT address, block_height, CAST(b AS BIGINT) AS balance FROM walk WHERE accepted"""

ADDRESS_HISTORY_SQL = LOG_RECORDS_SQL + """
SELECT address, block_height, tx_id, CASE WHEN side = 'in' THEN 'sent' ELSE 'received' END AS direction,
       pos AS leg_index, amount
FROM legs WHERE address IN (SELECT address FROM watch_addresses)"""

# Guarded balances at the last height of every month, from each address's
# first row on.
ADDRESS_BALANCE_AT_SQL = GUARDED_ROWS_SQL + """
, snaps AS (SELECT max(block_height) AS h FROM facts GROUP BY strftime(block_timestamp, '%Y%m')),
starts AS (SELECT address, min(block_height) AS f FROM g GROUP BY address)
SELECT s.address, sn.h AS height, CAST(arg_max(g.balance, g.block_height) AS BIGINT) AS balance,
       max(g.block_height) AS block_height
FROM starts s JOIN snaps sn ON sn.h >= s.f
JOIN g ON g.address = s.address AND g.block_height <= sn.h
GROUP BY s.address, sn.h"""

SUPPLY_BY_HEIGHT_SQL = LOG_RECORDS_SQL + """
, m AS (SELECT block_height,
               CAST(coalesce(sum(out_total_amount) FILTER (WHERE is_coinbase), 0) AS BIGINT) AS minted
        FROM rec GROUP BY block_height)
SELECT block_height, minted, CAST(sum(minted) OVER (ORDER BY block_height) AS BIGINT) AS supply FROM m"""

ADDRESS_ACTIVITY_SQL = LOG_RECORDS_SQL + """
SELECT address, min(block_height) AS first_height, max(block_height) AS last_height,
       CAST(coalesce(sum(balance_delta) FILTER (WHERE balance_delta > 0), 0) AS BIGINT) AS received,
       CAST(coalesce(-sum(balance_delta) FILTER (WHERE balance_delta < 0), 0) AS BIGINT) AS sent,
       count(DISTINCT (block_height, tx_id)) FILTER (WHERE balance_delta > 0) AS tx_received,
       count(DISTINCT (block_height, tx_id)) FILTER (WHERE balance_delta < 0) AS tx_sent
FROM changes GROUP BY address"""

BLOCK_FEE_STATS_SQL = LOG_RECORDS_SQL + """
SELECT block_height, count(*) AS tx_count,
       CAST(coalesce(sum(fee_amount) FILTER (WHERE NOT is_coinbase), 0) AS BIGINT) AS fees,
       CAST(coalesce(sum(out_total_amount) FILTER (WHERE is_coinbase), 0) AS BIGINT) AS minted,
       min(fee_amount / vsize) FILTER (WHERE NOT is_coinbase AND vsize > 0) AS min_rate,
       max(fee_amount / vsize) FILTER (WHERE NOT is_coinbase AND vsize > 0) AS max_rate,
       median(fee_amount / vsize) FILTER (WHERE NOT is_coinbase AND vsize > 0) AS median_rate
FROM facts GROUP BY block_height"""

# Bucket = how many of the edges 0, 1, 2, 5, ... 1000 sat/vB lie at or below the rate.
FEE_RATE_HISTOGRAM_SQL = LOG_RECORDS_SQL + """
, e AS (SELECT [0, 1, 2, 5, 10, 20, 50, 100, 200, 500, 1000]::DOUBLE[] AS edges),
r AS (SELECT strftime(block_timestamp, '%Y%m') AS month, fee_amount / vsize AS rate
      FROM facts WHERE NOT is_coinbase AND vsize > 0),
b AS (SELECT month, len(list_filter(edges, lambda x: x <= rate)) AS bucket, edges FROM r, e)
SELECT month, CAST(bucket AS BIGINT) AS bucket,
       CASE WHEN bucket > 0 THEN edges[bucket] END AS rate_lo,
       CASE WHEN bucket < len(edges) THEN edges[bucket + 1] END AS rate_hi,
       count(*) AS tx_count
FROM b GROUP BY month, bucket, edges"""

MONTHLY_ACTIVITY_SQL = LOG_RECORDS_SQL + """
, t AS (SELECT strftime(block_timestamp, '%Y%m') AS month, count(*) AS tx_count,
               CAST(coalesce(sum(out_total_amount) FILTER (WHERE NOT is_coinbase), 0) AS BIGINT) AS out_volume
        FROM facts GROUP BY 1),
a AS (SELECT strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS month,
             count(DISTINCT address) AS active_addresses FROM changes GROUP BY 1)
SELECT t.month, tx_count, coalesce(active_addresses, 0) AS active_addresses, out_volume
FROM t LEFT JOIN a USING (month)"""

COINBASE_REWARDS_BY_MONTH_SQL = LOG_RECORDS_SQL + """
SELECT address, strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS month,
       CAST(sum(balance_delta) AS BIGINT) AS reward, count(DISTINCT block_height) AS blocks
FROM changes WHERE event = 'coinbase' GROUP BY 1, 2"""

NEGATIVE_FEE_TRANSACTIONS_SQL = LOG_RECORDS_SQL + """
SELECT f.block_height, f.tx_id, f.fee_amount,
       (SELECT count(*) FROM legs l WHERE l.block_height = f.block_height AND l.tx_id = f.tx_id
          AND l.side = 'in' AND starts_with(l.address, 'unknown-')) AS unknown_legs
FROM facts f WHERE f.fee_amount < 0"""

LARGE_TRANSFERS_SQL = LOG_RECORDS_SQL + """
, top AS (
  SELECT block_height, tx_id, arg_min(address, (-amount, pos)) AS top_receiver,
         max(amount) AS top_amount
  FROM legs WHERE side = 'out' GROUP BY block_height, tx_id)
SELECT r.block_height, r.tx_id, r.out_total_amount, t.top_receiver, t.top_amount,
       CAST(len(r.vins) AS BIGINT) AS senders
FROM rec r LEFT JOIN top t USING (block_height, tx_id)
WHERE NOT r.is_coinbase AND r.out_total_amount >= 10000000000"""

ADDRESS_FLOW_EDGES_SQL = LOG_RECORDS_SQL + """
SELECT DISTINCT i.address AS src, o.address AS dst, o.amount, o.block_height
FROM legs i JOIN legs o ON i.block_height = o.block_height AND i.tx_id = o.tx_id
WHERE i.side = 'in' AND o.side = 'out'"""

TRANSFER_EDGES_SQL = LOG_RECORDS_SQL + """
SELECT DISTINCT CASE WHEN side = 'in' THEN 'address_tx' ELSE 'tx_address' END AS kind,
       CASE WHEN side = 'in' THEN address ELSE tx_id END AS src,
       CASE WHEN side = 'in' THEN tx_id ELSE address END AS dst, amount
FROM legs l
WHERE EXISTS (SELECT 1 FROM rec r WHERE r.block_height = l.block_height AND r.tx_id = l.tx_id
                AND len(r.vins) > 0 AND len(r.vouts) > 0)"""

TRANSACTION_VERTICES_SQL = LOG_RECORDS_SQL + """
SELECT tx_id, arg_min(timestamp, block_height) AS timestamp, min(block_height) AS block_height,
       arg_min(is_coinbase, block_height) AS is_coinbase
FROM rec GROUP BY tx_id"""

TOUCHED_ADDRESSES_SQL = LOG_RECORDS_SQL + "SELECT DISTINCT address FROM changes"

LATEST_VERSION_SQL = """
SELECT address, block_height, balance, _version FROM (
  SELECT *, row_number() OVER (PARTITION BY address, block_height
                               ORDER BY _version DESC, balance DESC) AS rn FROM balance_state)
WHERE rn = 1"""
