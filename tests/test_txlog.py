"""Decoding of log messages. The messages are made up for the tests."""

import json

from utxoscope.operators.balances import balance_changes
from utxoscope.sources.txlog import decode_messages, read_transactions

LEG = {"address": "x", "amount": 1, "tx_id": "a"}
RECORD = {"tx_id": "a", "tx_index": 0, "timestamp": 1, "block_height": 2, "is_coinbase": False, "in_total_amount": 1,
          "out_total_amount": 1, "vins": [LEG], "vouts": [], "size": 1, "vsize": 1, "weight": 1}
VALUES = [
    (RECORD, True), (RECORD | {"extra": {"tx_id": 7}}, True), (RECORD | {"tx_id": 7}, False),
    (RECORD | {"vins": [LEG | {"address": 5}]}, False), (RECORD | {"vins": [LEG, LEG | {"tx_id": 5}]}, False),
    (RECORD | {"size": None}, True), ({k: v for k, v in RECORD.items() if k != "size"}, False), (RECORD | {"weight": None}, False),
]


def messages(spark):
    texts = [(json.dumps(v), ok) for v, ok in VALUES]
    texts += [(texts[0][0] + "x", False), (texts[0][0][:40], False), (None, False), ("[]", False)]
    rows = [(0, i, "k", v) for i, (v, _) in enumerate(texts)]
    return spark.createDataFrame(rows, "partition int, offset long, key string, value string"), [ok for _, ok in texts]


def test_only_whole_well_typed_records_decode(spark):
    table, want = messages(spark)
    assert [r.decoded for r in decode_messages(table).orderBy("offset").collect()] == want


def test_filters_do_not_repeat_the_parser(spark):
    changes = balance_changes(read_transactions(messages(spark)[0])).where("balance_delta > 0 AND block_height > 1")
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('from_json(StructField(r,') == 1
