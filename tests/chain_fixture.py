"""A hand-worked three-block chain (amounts in satoshi).

| h | tx | spends           | outputs (by n)          |
| 0 | t0 | coinbase         | A 5000                  |
| 1 | t1 | coinbase         | B 5000, Z 0             |
| 1 | t2 | t0:0             | C 1000, A 3400, C 500   |
| 2 | t3 | coinbase         | A 5000                  |
| 2 | t4 | t2:0, t1:0, t2:2 | D 6000, C 450           |
| 2 | t5 | t4:0             | E 5990                  |
"""

from decimal import Decimal

from utxoscope.schemas import BLOCK


def _out(n, addr, sat):
    return {"n": n, "value": Decimal(sat) / Decimal(10 ** 8),
            "scriptPubKey": {"type": "pubkeyhash", "asm": "", "hex": "", "address": addr,
                             "addresses": None}}


def _tx(txid, spends, outs):
    if spends is None:
        vin = [{"coinbase": "04ffff", "txid": None, "vout": None, "sequence": 1, "scriptSig": None}]
    else:
        vin = [{"coinbase": None, "txid": t, "vout": n, "sequence": 1, "scriptSig": {"asm": "sig"}}
               for t, n in spends]
    return {"txid": txid, "index": None, "time": None, "fee": None, "size": 200, "vsize": 150,
            "weight": 600, "vin": vin, "vout": [_out(i, a, s) for i, (a, s) in enumerate(outs)]}


def chain_rows():
    blocks = {
        0: [_tx("t0", None, [("A", 5000)])],
        1: [_tx("t1", None, [("B", 5000), ("Z", 0)]),
            _tx("t2", [("t0", 0)], [("C", 1000), ("A", 3400), ("C", 500)])],
        2: [_tx("t3", None, [("A", 5000)]),
            _tx("t4", [("t2", 0), ("t1", 0), ("t2", 2)], [("D", 6000), ("C", 450)]),
            _tx("t5", [("t4", 0)], [("E", 5990)])],
    }
    return [{"height": h, "hash": f"h{h}", "previousblockhash": f"h{h - 1}" if h else None,
             "time": 1231006505 + 21600 * h, "nonce": 1, "difficulty": 1.0, "tx": txs}
            for h, txs in blocks.items()]


def chain_docs(spark):
    return spark.createDataFrame(chain_rows(), BLOCK)


def empty_dump(spark):
    return spark.createDataFrame([], "line_id bigint, load_version bigint, line string")
