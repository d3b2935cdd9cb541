"""The log-side derivations in one place: records read from the
transaction log, up to the ledger, balances and the flow graph."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from utxoscope.operators import balances as BAL
from utxoscope.operators import graph as G
from utxoscope.operators import ledger as L
from utxoscope.sources.txlog import read_transactions


class LogFrames:
    def __init__(self, messages: DataFrame | None = None, records: DataFrame | None = None,
                 bucket_size: int = 10_000):
        if records is None and messages is None:
            raise ValueError("messages or records are required")
        self.messages = messages
        self._records = records
        self.bucket_size = bucket_size

    @cached_property
    def records(self) -> DataFrame:
        return self._records if self._records is not None else read_transactions(self.messages)

    @cached_property
    def facts(self) -> DataFrame:
        return L.transaction_facts(self.records)

    @cached_property
    def changes(self) -> DataFrame:
        return BAL.balance_changes(self.records)

    @cached_property
    def net(self) -> DataFrame:
        return BAL.block_net_changes(self.changes)

    @cached_property
    def running(self) -> DataFrame:
        return BAL.running_balances(self.net, bucket_size=self.bucket_size) \
            .select("address", "block_height", "balance")

    @cached_property
    def guarded(self) -> DataFrame:
        return BAL.guarded_balances(self.net, bucket_size=self.bucket_size)

    @cached_property
    def flow_edges(self) -> DataFrame:
        return G.address_flow_edges(self.records)
