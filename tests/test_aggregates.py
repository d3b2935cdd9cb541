"""Approximate aggregates against exact values computed in DuckDB, and the
unspent output set against SQL on everything but the derived address."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from tests.compare import assert_same, duck
from utxoscope.plans import block_jobs as BJ
from utxoscope.plans import log_jobs as LJ

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_fee_rate_quantiles_within_rank_error(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    _, rows = duck(folder, LJ.LOG_RECORDS_SQL + """
        SELECT strftime(block_timestamp, '%Y%m'), fee_amount / vsize FROM facts
        WHERE NOT is_coinbase AND vsize > 0""")
    rates = defaultdict(list)
    for m, r in rows:
        rates[m].append(r)
    got = {r.month: r for r in LJ.approx_fee_rate_quantiles(spark, folder).collect()}
    assert set(got) == set(rates)
    for m, rs in rates.items():
        rs.sort()
        n = len(rs)
        for q, v in ((0.1, got[m].p10), (0.5, got[m].p50), (0.9, got[m].p90)):
            ranks = [i + 1 for i, x in enumerate(rs) if x == v]
            assert ranks, (m, q, v)
            assert min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * q * n, (m, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_active_addresses_within_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    cols, rows = duck(folder, LJ.MONTHLY_ACTIVITY_SQL)
    exact = {r[cols.index("month")]: r[cols.index("active_addresses")] for r in rows
             if r[cols.index("active_addresses")] > 0}
    got = {r.month: r.approx_active for r in LJ.approx_monthly_active_addresses(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[m] - e) / e for m, e in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


UTXO_WITHOUT_ADDRESS_SQL = BJ.LOOKUP_SQL + """
, bc AS (
  SELECT DISTINCT o.tx_id, o.o.n AS n,
         CAST(CAST(o.o.value AS DECIMAL(38, 8)) * 100000000 AS BIGINT) AS amount, c.created_height
  FROM outs o JOIN created c ON c.tx_id = o.tx_id AND o.block_height = c.created_height),
cand AS (
  SELECT tx_id, n, value AS amount, 'index' AS source, CAST(NULL AS BIGINT) AS created_height FROM idx
  UNION ALL
  SELECT tx_id, n, amount, 'block', created_height FROM bc b
  WHERE NOT EXISTS (SELECT 1 FROM idx i WHERE i.tx_id = b.tx_id AND i.n = b.n))
SELECT * FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM req r WHERE r.prev_tx_id = c.tx_id AND r.prev_n = c.n)"""


@pytest.mark.parametrize("scale", SCALES)
def test_utxo_set_outpoints_and_amounts(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = BJ.utxo_set(spark, folder).select("tx_id", "n", "amount", "source", "created_height")
    assert_same(got, folder, UTXO_WITHOUT_ADDRESS_SQL)


PAIRED_OUTPOINTS_SQL = BJ.LOOKUP_SQL + """
, bc AS (
  SELECT DISTINCT o.tx_id, o.o.n AS n,
         CAST(CAST(o.o.value AS DECIMAL(38, 8)) * 100000000 AS BIGINT) AS amount,
         o.o.scriptPubKey.address AS address
  FROM outs o JOIN created c ON c.tx_id = o.tx_id AND o.block_height = c.created_height)
SELECT i.tx_id, i.n, i.value, b.amount, i.address, b.address FROM idx i JOIN bc b USING (tx_id, n)"""


@pytest.mark.parametrize("scale", SCALES)
def test_index_block_mismatches_on_values_and_given_addresses(spark, data_dir, scale):
    """Every value disagreement is reported with both values; where the block
    output names its address outright, the address comparison is checked
    too (other scripts derive theirs by hashing)."""
    folder = os.path.join(data_dir, scale)
    _, pairs = duck(folder, PAIRED_OUTPOINTS_SQL)
    got = {(r.tx_id, r.n): r for r in BJ.index_block_mismatches(spark, folder).collect()}
    value_diff = {(t, n): (iv, bv) for t, n, iv, bv, _ia, _ba in pairs if iv != bv}
    assert {k: (r.index_value, r.block_value) for k, r in got.items()
            if r.index_value != r.block_value} == value_diff
    given = {(t, n): (iv, bv, ia, ba) for t, n, iv, bv, ia, ba in pairs if ba is not None}
    want = {k for k, (iv, bv, ia, ba) in given.items() if iv != bv or ia != ba}
    assert {k for k in got if k in given} == want
    assert value_diff or want
