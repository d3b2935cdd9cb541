"""Gaps and backfills against ranges enumerated height by height."""

import os

import pytest

from tests.compare import rows_of_spark
from utxoscope.plans import progress_jobs as PJ
from utxoscope.plans.common import block_frames
from utxoscope.sources.tables import Tables

REQUESTS = "request_id long, topic string, network string, start_height long, end_height long"


def missing(requests, recorded, tip):
    """{request position: its unrecorded heights in order}"""
    done = {tuple(r) for r in recorded}
    return [[h for h in range(r[3], (tip if r[4] is None else r[4]) + 1) if (h, r[1], r[2]) not in done]
            if r[3] is not None and (r[4] is not None or tip is not None) else [] for r in requests]


def test_backfill_gives_the_enriched_rows_of_missing_heights(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, folder)
    requests = [r for r in t.backfill_requests.select("request_id", "topic", "network", "start_height", "end_height").collect()
                if r.topic == "transactions"]
    heights = {r.height for r in t.block_docs.select("height").collect()} - {None}
    done = {tuple(r) for r in t.indexed_heights.select("block_height", "topic", "network").collect()}
    asked = {h for h in heights for r in requests if r.start_height <= h <= (max(heights) if r.end_height is None else r.end_height)
             and (h, r.topic, r.network) not in done}
    assert asked
    want = block_frames(spark, folder).enriched.where("block_height IN (%s)" % ",".join(map(str, asked)))
    got = PJ.backfill_range(spark, folder)
    assert sorted(rows_of_spark(got), key=repr) == sorted(rows_of_spark(want.select(*got.columns)), key=repr)
