"""The block-side derivations in one place.

``BlockFrames`` wires the operators from raw block documents and the outputs
dump up to enriched records. Every attribute is a lazy DataFrame; nothing is
executed until a job acts on one. Shared sub-plans (the de-duplicated blocks,
the outputs) appear once per query plan and Spark reuses their exchanges.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.config import BIP30_DUPLICATE_HEIGHTS, BIP30_DUPLICATE_TXIDS
from utxoscope.operators import blocks as B
from utxoscope.operators import enrich as E
from utxoscope.operators import resolve as R
from utxoscope.sources.blocks import scan_blocks
from utxoscope.sources.dump import load_output_index


class BlockFrames:
    def __init__(self, block_docs: DataFrame, dump_lines: DataFrame | None = None,
                 index: DataFrame | None = None, lo: int | None = None, hi: int | None = None,
                 mainnet: bool = True, dup_ids=BIP30_DUPLICATE_TXIDS,
                 dup_heights=BIP30_DUPLICATE_HEIGHTS, node_docs: DataFrame | None = None,
                 extra_outputs: DataFrame | None = None, outputs: DataFrame | None = None):
        """``block_docs`` are the blocks to process (optionally cut to
        ``[lo, hi]``); ``node_docs`` stands for the node that serves raw
        transactions for the fallback lookup and defaults to the same
        documents over all heights. ``index`` is a resolved output index;
        by default it is loaded from ``dump_lines``. ``extra_outputs`` are
        further block outputs (as from ``flatten_outputs``) that the fallback
        lookup may use, such as those of earlier stream batches. ``outputs``
        are the outputs of ``block_docs`` where a job has them already; by
        default they are derived from the documents."""
        self.block_docs = block_docs
        self.dump_lines = dump_lines
        self._index = index
        self.lo, self.hi = lo, hi
        self.mainnet = mainnet
        self.dup_ids, self.dup_heights = list(dup_ids), list(dup_heights)
        self.node_docs = node_docs
        self.extra_outputs = extra_outputs
        self._outputs = outputs

    @contextmanager
    def shared(self) -> Iterator[BlockFrames]:
        """For a job that needs the output index and the outputs several times: until the
        end of the block both are kept once derived. The job must be done by then. Scripts
        are left out, as addresses are what the outputs are used for."""
        self.index = self.index.persist()
        self.outputs = self.outputs.drop("script_type", "script_hex", "script_asm").persist()
        try:
            yield self
        finally:
            self.index.unpersist()
            self.outputs.unpersist()

    def at(self, heights: DataFrame) -> BlockFrames:
        """The frames of the blocks at ``heights`` (one column, ``height``) alone; lookups
        still use all blocks. The heights, a number for each block, are sent to where the
        documents lie, so that no document is moved to pick it."""
        part = BlockFrames(self.block_docs, self.dump_lines, mainnet=self.mainnet,
                           dup_ids=self.dup_ids, dup_heights=self.dup_heights)
        part.blocks = self.blocks.join(F.broadcast(heights), "height", "left_semi")
        part.index, part.fallback_outputs = self.index, self.fallback_outputs
        return part

    # -- blocks and transactions ------------------------------------------------
    @cached_property
    def blocks(self) -> DataFrame:
        return scan_blocks(self.block_docs, self.lo, self.hi)

    @cached_property
    def elements(self) -> DataFrame:
        return B.transaction_elements(self.blocks)

    @cached_property
    def valid(self) -> DataFrame:
        return B.valid_elements(self.elements)

    @cached_property
    def kept(self) -> DataFrame:
        return B.kept_elements(self.valid, self.dup_ids, self.dup_heights)

    @cached_property
    def transactions(self) -> DataFrame:
        return B.flatten_transactions(self.valid)

    @cached_property
    def kept_transactions(self) -> DataFrame:
        """Kept transactions with the block time the record carries."""
        return self.kept.select(
            "block_height", F.col("t.txid").alias("tx_id"),
            F.coalesce(F.col("t.index"), F.col("pos")).cast("long").alias("tx_index"),
            B.is_coinbase(F.col("t")).alias("is_coinbase"),
            "block_time", F.col("t.size").alias("size"), F.col("t.vsize").alias("vsize"),
            F.coalesce(F.col("t.weight"), F.lit(0).cast("long")).alias("weight"))

    # -- inputs and outputs -------------------------------------------------------
    @cached_property
    def inputs(self) -> DataFrame:
        return B.flatten_inputs(self.valid)

    @cached_property
    def outputs(self) -> DataFrame:
        if self._outputs is not None:
            return self._outputs
        return B.flatten_outputs(self.valid, self.mainnet)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Rows of kept transactions, derived from the rows of all valid ones
        so that both share one sub-plan (and one pass of the address UDF)."""
        return B.drop_known_duplicates(df, self.dup_ids, self.dup_heights)

    @cached_property
    def kept_inputs(self) -> DataFrame:
        return self._keep(self.inputs)

    @cached_property
    def kept_outputs(self) -> DataFrame:
        return self._keep(self.outputs)

    # -- lookups --------------------------------------------------------------------
    @cached_property
    def index(self) -> DataFrame:
        if self._index is not None:
            return self._index
        if self.dump_lines is None:
            raise ValueError("an output index or the dump lines are required")
        return load_output_index(self.dump_lines)

    @cached_property
    def node(self) -> "BlockFrames":
        """The documents that stand for the node (all heights)."""
        if self.node_docs is None and self.lo is None and self.hi is None:
            return self
        docs = self.node_docs if self.node_docs is not None else self.block_docs
        return BlockFrames(docs, mainnet=self.mainnet, index=self._index,
                           dup_ids=self.dup_ids, dup_heights=self.dup_heights)

    @cached_property
    def fallback_outputs(self) -> DataFrame:
        outs = self.node.outputs
        if self.extra_outputs is not None:
            outs = outs.unionByName(self.extra_outputs.select(*outs.columns))
        return R.block_outputs(outs)

    @cached_property
    def spent_outpoints(self) -> DataFrame:
        return R.spent_outpoints(self.inputs)

    @cached_property
    def resolved(self) -> DataFrame:
        return R.resolve_inputs(self.inputs, self.index, self.fallback_outputs)

    @cached_property
    def kept_resolved(self) -> DataFrame:
        return self._keep(self.resolved)

    # -- enrichment -----------------------------------------------------------------
    @cached_property
    def legs(self) -> DataFrame:
        return E.address_legs(self.kept_resolved, self.kept_outputs)

    @cached_property
    def enriched(self) -> DataFrame:
        return E.enrich_transactions(self.kept_transactions, self.legs)
