"""Fetching blocks through a transport made up for the test."""

import json

from utxoscope.sources.node import fetch_blocks


def transport():
    def call(requests):
        out = []
        for method, params in requests:
            if method == "getblockhash":
                out.append(json.dumps(f"h{params[0]}") if params[0] <= 7 else None)
            else:
                assert params[1] == 2
                out.append('{"height": %s, "hash": "%s", "tx": [{"txid": "t", "vout": [{"n": 0, "value": 0.3}]}]}' % (params[0][1:], params[0]))
        return out
    return call


def test_blocks_up_to_the_tip_arrive_with_exact_amounts(spark):
    got = fetch_blocks(spark, 2, 11, transport, batch_size=3, partitions=2).collect()
    assert sorted((r.height, r.hash, str(r.tx[0].vout[0].value)) for r in got) == [(h, f"h{h}", "0.30000000") for h in range(2, 8)]
