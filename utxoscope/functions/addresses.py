"""Address attribution for output scripts.

Every output gets an address or a label by a ladder of rules, the first
match winning (see ``attribute_address``). Hashing and Base58Check run in
one Arrow-batched pandas UDF; every other step is a native expression. The
UDF receives NULL for rows that need no hashing, so its cost is confined to
the few outputs whose node document carries no address.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxoscope.config import P2PKH_MAINNET, P2PKH_TESTNET, P2SH_MAINNET, P2SH_TESTNET
from utxoscope.functions import base58

_EVEN_HEX = r"^([0-9a-fA-F]{2})+$"
_SCRIPT = r"^([0-9a-fA-F]{2})*$"
_HEX40 = r"^[0-9a-fA-F]{40}$"


@F.pandas_udf(T.StringType())
def encode_address(version: pd.Series, data_hex: pd.Series, hashed: pd.Series) -> pd.Series:
    """Vectorised Base58Check over (version byte, hex payload, hash first?)."""
    out = [
        None if d is None or (isinstance(d, float)) or pd.isna(v) else
        base58.encode(int(v), d, bool(h))
        for v, d, h in zip(version, data_hex, hashed)
    ]
    return pd.Series(out, dtype="object")


def _tokens(asm: Column) -> Column:
    """Whitespace-separated tokens, like Python's ``str.split()``."""
    trimmed = F.regexp_replace(asm, r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, r"\s+"))


def _count(text: Column, needle: str) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)).cast("long")


def p2pkh_parts(script_hex: Column, mainnet: bool = True):
    """(valid, version, payload) of the pay-to-pubkey-hash rule: the script
    must start with 76a914 and carry 40 hex characters after it."""
    payload = F.substring(script_hex, 7, 40)
    valid = (F.substring(script_hex, 1, 6) == "76a914") & payload.rlike(_HEX40)
    return valid, F.lit(P2PKH_MAINNET if mainnet else P2PKH_TESTNET), payload


def p2pkh_label(script_hex: Column) -> Column:
    return F.concat(F.lit("INVALID_P2PKH_SCRIPT_"), F.substring(script_hex, 1, 10))


def hex_ok(data: Column) -> Column:
    return F.coalesce(data.rlike(_EVEN_HEX), F.lit(False))


def script_ok(script_hex: Column) -> Column:
    """Whole bytes in hexadecimal; a script, unlike a key, may have none."""
    return F.coalesce(script_hex.rlike(_SCRIPT), F.lit(False))


def unknown_label(asm: Column) -> Column:
    return F.concat(F.lit("UNKNOWN_"), F.substring(asm, 1, 30))


def with_attributed_address(df: DataFrame, spk: str, out: str = "address",
                            mainnet: bool = True) -> DataFrame:
    """Adds column ``out``: the address ladder over the ``scriptPubKey``
    struct column ``spk``. The first matching rule wins:

    a. ``address`` set: it.            b. ``addresses`` non-empty: the first.
    c. nulldata starting OP_RETURN: ``OP_RETURN_`` + data[:20] + ``...``.
    d. pubkey: P2PKH of HASH160(first asm token).
    e. pubkeyhash (or untyped 76a914 script): Base58Check of the hash in it,
       or ``INVALID_P2PKH_SCRIPT_`` + hex[:10] when broken.
    f. scripthash, multisig (or untyped a914 script): P2SH of HASH160 of the
       whole script (deliberately not the canonical scripthash address).
    g. witness v0 without an address: ''.
    h. more than 100 OP_CHECKSIG: ``UNKNOWN_`` + asm[:30].
    i. nonstandard: ``NONSTANDARD_`` + hex[:20] + ``...``.
    j. ``<key> OP_CHECKSIG``: as d.   k. P2PKH-shaped asm: as e.
    l. OP_CHECKMULTISIG without OP_CHECKSIG: as f.
    m. anything else, or a rule that fails: ``UNKNOWN_`` + asm[:30].

    The rule is computed in its own projection so that the expression tree
    stays small enough for whole-stage code generation.
    """
    s = F.col(spk)
    staged = df.withColumns({
        "_a_addr": s.getField("address"),
        "_a_addrs": s.getField("addresses"),
        "_a_typ": F.coalesce(s.getField("type"), F.lit("")),
        "_a_hex": F.coalesce(s.getField("hex"), F.lit("")),
        "_a_asm": F.coalesce(s.getField("asm"), F.lit("")),
    }).withColumn("_a_toks", _tokens(F.col("_a_asm")))
    typ, hx, asm, toks = F.col("_a_typ"), F.col("_a_hex"), F.col("_a_asm"), F.col("_a_toks")
    first = F.get(toks, 0)
    has_checksig = asm.contains("OP_CHECKSIG")
    rule = (
        F.when(F.col("_a_addr").isNotNull(), F.lit("a"))
        .when(F.coalesce(F.size(F.col("_a_addrs")), F.lit(0)) > 0, F.lit("b"))
        .when((typ == "nulldata") & (F.size(toks) == 0), F.lit("m"))
        .when((typ == "nulldata") & (first == "OP_RETURN"), F.lit("c"))
        .when(typ == "pubkey", F.lit("d"))
        .when((typ == "pubkeyhash") | ((typ == "") & hx.startswith("76a914")), F.lit("e"))
        .when(typ.isin("scripthash", "multisig") | ((typ == "") & hx.startswith("a914")), F.lit("f"))
        .when(typ.isin("witness_v0_keyhash", "witness_v0_scripthash"), F.lit("g"))
        .when(_count(asm, "OP_CHECKSIG") > 100, F.lit("h"))
        .when(typ == "nonstandard", F.lit("i"))
        .when(has_checksig & (F.size(toks) == 2) & (F.get(toks, 1) == "OP_CHECKSIG"), F.lit("d"))
        .when(has_checksig & asm.contains("OP_DUP OP_HASH160")
              & asm.contains("OP_EQUALVERIFY OP_CHECKSIG"), F.lit("e"))
        .when(~has_checksig & asm.contains("OP_CHECKMULTISIG"), F.lit("f"))
        .otherwise(F.lit("m"))
    )
    staged = staged.withColumn("_a_rule", rule)
    r = F.col("_a_rule")
    pkh_ok, pkh_version, pkh_payload = p2pkh_parts(hx, mainnet)
    staged = staged.withColumn("_a_pkh_ok", pkh_ok).withColumns({
        "_a_ver": (F.when((r == "d") & hex_ok(first), F.lit(P2PKH_MAINNET))
                   .when((r == "e") & F.col("_a_pkh_ok"), pkh_version)
                   .when((r == "f") & script_ok(hx), F.lit(P2SH_MAINNET if mainnet else P2SH_TESTNET))
                   ).cast("int"),
        "_a_data": (F.when((r == "d") & hex_ok(first), first)
                    .when((r == "e") & F.col("_a_pkh_ok"), pkh_payload)
                    .when((r == "f") & script_ok(hx), hx)),
    })
    staged = staged.withColumn("_a_enc", encode_address(F.col("_a_ver"), F.col("_a_data"), r != "e"))
    nulldata = F.concat(F.lit("OP_RETURN_"),
                        F.substring(F.array_join(F.slice(toks, 2, 1 << 30), " "), 1, 20),
                        F.lit("..."))
    address = (
        F.when(r == "a", F.col("_a_addr"))
        .when(r == "b", F.get(F.col("_a_addrs"), 0))
        .when(r == "c", nulldata)
        .when((r == "e") & ~F.col("_a_pkh_ok"), p2pkh_label(hx))
        .when(r.isin("d", "e", "f") & F.col("_a_data").isNotNull(), F.col("_a_enc"))
        .when(r == "g", F.lit(""))
        .when(r == "i", F.concat(F.lit("NONSTANDARD_"), F.substring(hx, 1, 20), F.lit("...")))
        .otherwise(unknown_label(asm))
    )
    temps = [c for c in staged.columns if c.startswith("_a_")]
    return staged.withColumn(out, address).drop(*temps)


def pubkey_address(key: Column) -> Column:
    """P2PKH address of HASH160(key); NULL for an empty, odd or non-hex key."""
    ok = hex_ok(key)
    return encode_address(F.when(ok, F.lit(P2PKH_MAINNET)).cast("int"), F.when(ok, key), F.lit(True))


def pubkey_hash_address(script_hex: Column, mainnet: bool = True) -> Column:
    """Address of a pay-to-pubkey-hash script, or the INVALID label."""
    hx = F.coalesce(script_hex, F.lit(""))
    ok, version, payload = p2pkh_parts(hx, mainnet)
    return F.when(ok, encode_address(version.cast("int"), payload, F.lit(False))) \
        .otherwise(p2pkh_label(hx))


def script_hash_address(script_hex: Column, asm: Column, mainnet: bool = True) -> Column:
    """P2SH-style address of HASH160 of the whole script, also of an empty one;
    the UNKNOWN label for hex that is odd or not hexadecimal."""
    hx = F.coalesce(script_hex, F.lit(""))
    ok = script_ok(hx)
    version = F.lit(P2SH_MAINNET if mainnet else P2SH_TESTNET)
    return F.when(ok, encode_address(version.cast("int"), F.when(ok, hx), F.lit(True))) \
        .otherwise(unknown_label(F.coalesce(asm, F.lit(""))))


def standard_address(spk: Column):
    """(address, reason) by the alternative rules for standard outputs:
    a non-empty address; else addresses[0]; else for OP_CHECKSIG the P2PKH
    of the first token; else for OP_CHECKMULTISIG the P2SH of the UTF-8 text
    ``m k1 ... kn n OP_CHECKMULTISIG``; else NULL with reason 'no_address'."""
    asm = F.coalesce(spk.getField("asm"), F.lit(""))
    toks = _tokens(asm)
    addr = spk.getField("address")
    addrs = spk.getField("addresses")
    keys = F.slice(toks, 2, F.greatest(F.size(toks) - 3, F.lit(0)))
    m = F.get(toks, 0).try_cast("int")
    text = F.concat(m.cast("string"), F.lit(" "), F.array_join(keys, " "), F.lit(" "),
                    F.size(keys).cast("string"), F.lit(" OP_CHECKMULTISIG"))
    text_hex = F.lower(F.hex(F.encode(text, "UTF-8")))
    use_key = ~(F.coalesce(addr, F.lit("")) != "") & ~(F.coalesce(F.size(addrs), F.lit(0)) > 0) \
        & asm.contains("OP_CHECKSIG")
    use_multisig = ~(F.coalesce(addr, F.lit("")) != "") & ~(F.coalesce(F.size(addrs), F.lit(0)) > 0) \
        & ~asm.contains("OP_CHECKSIG") & asm.contains("OP_CHECKMULTISIG") & m.isNotNull()
    first = F.get(toks, 0)
    key_ok = hex_ok(first)
    version = F.when(use_key & key_ok, F.lit(P2PKH_MAINNET)).when(use_multisig, F.lit(P2SH_MAINNET))
    data = F.when(use_key & key_ok, first).when(use_multisig, text_hex)
    address = (
        F.when(F.coalesce(addr, F.lit("")) != "", addr)
        .when(F.coalesce(F.size(addrs), F.lit(0)) > 0, F.get(addrs, 0))
        .when(data.isNotNull(), encode_address(version.cast("int"), data, F.lit(True)))
    )
    reason = F.when(address.isNull(), F.lit("no_address"))
    return address, reason
