"""Lots matched by a plain queue, on changes made up for the test and on the log."""

import random
from collections import defaultdict, deque

import pytest

from utxoscope.operators.lots import match_lots
from utxoscope.plans import log_jobs as LJ


def queued(changes):
    """{(address, received, spent): amount}, one address after the other"""
    found = defaultdict(int)
    by_address = defaultdict(list)
    for address, height, net in changes:
        by_address[address].append((height, net))
    for address, rows in by_address.items():
        lots = deque()
        for height, net in sorted(rows):
            if net > 0:
                lots.append([height, net])
            need = -net
            while need > 0 and lots:
                used = min(need, lots[0][1])
                found[address, lots[0][0], height] += used
                need -= used
                lots[0][1] -= used
                if not lots[0][1]:
                    lots.popleft()
            if need > 0:
                found[address, None, height] += need
        for height, rest in lots:
            found[address, height, None] += rest
    return dict(found)


def as_dict(df):
    rows = df.collect()
    found = {(r.address, r.received_height, r.spent_height): r.amount for r in rows}
    assert len(found) == len(rows)
    return found


def test_lots_equal_a_queue(spark):
    rnd = random.Random(8)
    changes = [("a", 1, 10), ("a", 2, -4), ("a", 3, -9), ("a", 4, 5), ("", 1, 0), ("b", 5, -3), ("c", 0, 7)]
    changes += [("hot", h, rnd.choice([0, 1, 5, 5, 40, -1, -5, -5, -30])) for h in range(3000)]
    changes += [(f"x{a}", h, rnd.randrange(-9, 10)) for a in range(40) for h in range(a)]
    net = spark.createDataFrame(changes, "address string, block_height long, net long")
    assert as_dict(match_lots(net)) == queued(changes)
    assert match_lots(net.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lots_of_the_log(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    changes = [tuple(r) for r in LJ.block_net_changes(spark, folder).select("address", "block_height", "net").collect()]
    assert as_dict(LJ.match_lots(spark, folder)) == queued(changes)
