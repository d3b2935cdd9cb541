"""Defaults shared by the jobs. Every one of them is also a parameter."""

# Satoshi per coin.
SATOSHI = 100_000_000

# The transaction log is split into 39 height ranges of 52,560 blocks
# (about one year each); the last range is open-ended.
RANGE_SIZE = 52_560
RANGE_COUNT = 39

# Topic and network names used by the progress set and the message log.
TOPIC = "transactions"
NETWORK = "bitcoin"

# BIP30: the two historical coinbase transactions whose ids were reused,
# and the heights of the blocks holding the repeats that are dropped.
BIP30_DUPLICATE_TXIDS = (
    "d5d27987d2a3dfc724e359870c6644b40e497bdc0589a033220fe15429d88599",
    "e3bf3d07d4b0375638d5f1db5255fe07ba2c4cb067cd81b84ee974b6585fb468",
)
BIP30_DUPLICATE_HEIGHTS = (91812, 91722)

# Base58 alphabet used by Base58Check addresses.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Address version bytes: pay-to-pubkey-hash and pay-to-script-hash, on
# mainnet and on testnet.
P2PKH_MAINNET = 0x00
P2PKH_TESTNET = 0x6F
P2SH_MAINNET = 0x05
P2SH_TESTNET = 0xC4
