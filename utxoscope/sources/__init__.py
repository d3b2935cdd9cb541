"""Readers and writers: tables, block documents, output dumps, the
transaction log, a node client, and the ledger/balance/graph sinks."""
