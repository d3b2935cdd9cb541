"""Books that do not close are found, from sources that are read once."""

from tests.chain_fixture import chain_docs
from utxoscope.operators.chain import BlockFrames
from utxoscope.plans import block_jobs
from utxoscope.schemas import DUMP_LINE


def test_dump_is_parsed_once_and_differences_are_found(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    # made up: the index holds t0's output at 4000 instead of 5000, F's output is older than the blocks
    lines = ["t0;0;4000;pubkeyhash;A", "t0;0;4000;pubkeyhash;A", "x0;0;7;pubkeyhash;F", "broken", None]
    rows = spark.sparkContext.parallelize([(i, 1, line) for i, line in enumerate(lines)], 2).map(counted)
    frames = BlockFrames(chain_docs(spark), spark.createDataFrame(rows, DUMP_LINE, verifySchema=False))
    monkeypatch.setattr(block_jobs, "block_frames", lambda *_: BlockFrames(frames.block_docs, frames.dump_lines))
    found = block_jobs.reconcile_balances(spark, "")
    assert [tuple(r) for r in found.collect()] == [("A", 0, 13400, 4000, 8400, 1000)]
    assert read.value == len(lines)
