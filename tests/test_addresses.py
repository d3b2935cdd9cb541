"""Known-answer vectors for every step of the address ladder."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from utxoscope.functions import addresses as A
from utxoscope.functions.base58 import b58encode
from utxoscope.schemas import SCRIPT_PUB_KEY



def base58_check(data_hex):
    data = bytes.fromhex(data_hex)
    return b58encode(data + sha256(sha256(data).digest()).digest()[:4])


# Public key of the secp256k1 generator point, and the hash160 of the
# genesis block's output key: both have well-known addresses.
G = "0279be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f81798"
H = "62e907b15cbf27d5425399ebf6f0fb50ebb88f18"
CHECKSIGS = " ".join(["OP_CHECKSIG"] * 101)

# the hash160 of no bytes is b472a266d0bd89c13706a4132ccfb16f7c3b9fcb
EMPTY_SCRIPT = base58_check("05b472a266d0bd89c13706a4132ccfb16f7c3b9fcb")

LADDER = [
    # (type, asm, hex, address, addresses) -> expected
    ((None, None, None, "X", ["Y"]), "X"),
    ((None, None, None, None, ["Y", "Z"]), "Y"),
    (("nulldata", "OP_RETURN 00112233445566778899aabb", "6a", None, None),
     "OP_RETURN_00112233445566778899..."),
    (("pubkey", f"{G} OP_CHECKSIG", None, None, None), "1BgGZ9tcN4rm9KBzDn7KprQz87SZ26SAMH"),
    ((None, f"{G} OP_CHECKSIG", None, None, None), "1BgGZ9tcN4rm9KBzDn7KprQz87SZ26SAMH"),
    (("pubkeyhash", "", f"76a914{H}88ac", None, None), "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"),
    (("pubkeyhash", "", "deadbeef0011", None, None), "INVALID_P2PKH_SCRIPT_deadbeef00"),
    (("scripthash", "", f"a914{H}87", None, None), "3C8gcQisLEtN3B2XLvKykzup34PBjzfABU"),
    (("multisig", f"1 {G} 1 OP_CHECKMULTISIG", f"5121{G}51ae", None, None),
     "3DicS6C8JZm59RsrgXr56iVHzYdQngiehV"),
    ((None, f"1 {G} 1 OP_CHECKMULTISIG", f"5121{G}51ae", None, None),
     "3DicS6C8JZm59RsrgXr56iVHzYdQngiehV"),
    (("witness_v0_keyhash", "0 abcd", "0014abcd", None, None), ""),
    (("nonstandard", CHECKSIGS, "ac" * 101, None, None), "UNKNOWN_OP_CHECKSIG OP_CHECKSIG OP_CHE"),
    (("nonstandard", "OP_TRUE", "51", None, None), "NONSTANDARD_51..."),
    (("other", f"OP_DUP OP_HASH160 {H} OP_EQUALVERIFY OP_CHECKSIG", f"76a914{H}88ac", None, None),
     "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"),
    (("pubkey", "abc OP_CHECKSIG", None, None, None), "UNKNOWN_abc OP_CHECKSIG"),
    (("nulldata", "", "", None, None), "UNKNOWN_"),
    (("nulldata", "OP_NOP", "61", None, None), "UNKNOWN_OP_NOP"),
    (("scripthash", "x y", "abc", None, None), "UNKNOWN_x y"),
    (("scripthash", "", "", None, None), EMPTY_SCRIPT),
    (("multisig", None, None, None, None), EMPTY_SCRIPT),
    (("pubkey", "", None, None, None), "UNKNOWN_"),
    ((None, "OP_FOO", "", None, None), "UNKNOWN_OP_FOO"),
]


def _frame(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)],
                                 f"i int, spk struct<{SCRIPT_PUB_KEY.simpleString()[7:-1]}>")


def test_ladder_vectors(spark):
    df = _frame(spark, [r for r, _ in LADDER])
    got = {r["i"]: r["address"] for r in A.with_attributed_address(df, "spk").collect()}
    for i, (_, want) in enumerate(LADDER):
        assert got[i] == want, (LADDER[i][0], got[i], want)


def test_testnet_pubkey_hash(spark):
    df = spark.createDataFrame([(f"76a914{H}88ac",)], "hex string")
    assert df.select(A.pubkey_hash_address(F.col("hex"), mainnet=False)).first()[0] == \
        "mpXwg4jMtRhuSpVq4xS3HFHmCmWp9NyGKt"


def test_pubkey_address_rejects_bad_keys(spark):
    df = spark.createDataFrame([(G,), ("abc",), ("zz",), ("",)], "k string")
    got = [r[0] for r in df.select(A.pubkey_address(F.col("k"))).collect()]
    assert got == ["1BgGZ9tcN4rm9KBzDn7KprQz87SZ26SAMH", None, None, None]


def test_standard_multisig_hashes_the_text(spark):
    df = _frame(spark, [("multisig", f"1 {G} 1 OP_CHECKMULTISIG", f"5121{G}51ae", None, None),
                        ("weird", "OP_FOO", "", None, None)])
    address, reason = A.standard_address(F.col("spk"))
    got = df.orderBy("i").select(address, reason).collect()
    assert tuple(got[0]) == ("3PLf351ggat2Jas61BHTJa749U8TNRPFFz", None)
    assert tuple(got[1]) == (None, "no_address")


@pytest.mark.parametrize("data,want", [(b"\0\0\x01", "112"), (b"", ""), (b"\x00", "1")])
def test_base58_leading_zeros(data, want):
    assert b58encode(data) == want


def test_script_hash_address(spark):
    rows = [("scripthash", "", f"a914{H}87"), ("multisig", "asm", ""), ("multisig", "asm", None), ("scripthash", "x y", "abc"),
            ("scripthash", None, "zz")]
    df = spark.createDataFrame(rows, "type string, asm string, hex string")
    got = [r[0] for r in df.select(A.script_hash_address(F.col("hex"), F.col("asm"))).collect()]
    assert got == ["3C8gcQisLEtN3B2XLvKykzup34PBjzfABU", EMPTY_SCRIPT, EMPTY_SCRIPT, "UNKNOWN_x y", "UNKNOWN_"]
