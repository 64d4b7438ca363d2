import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from docferry.llm.sharding import ShardSet, reshard, write_shards
from docferry.llm.transfers import (
    Block,
    min_cost_transfers,
    min_cost_flow,
    plan_transfers,
)
from tests.helpers import assert_rows_equal, frame
from tests.llm.brute_force import EDGE_CASE_TEXTS, generate_text

TEXT_SCHEMA = "doc_id long, text string"


def sizes(rows) -> Counter:
    bytes_by_shard = Counter()
    for row in rows:
        bytes_by_shard[row.shard] += row.size
    return bytes_by_shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_min_cost_flow_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(60):
        supply = rng.multinomial(5, [1 / 3] * 3)
        demand = rng.multinomial(6, [1 / 4] * 4)
        costs = rng.integers(9, size=(3, 4))
        sources, targets = np.repeat(range(3), supply), np.repeat(range(4), demand)
        min_cost = min(
            costs[sources, assignment].sum()
            for assignment in set(permutations(targets, 5))
        )
        flow = min_cost_flow(supply, demand, costs)
        assert (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) <= demand).all()
        assert flow.min() >= 0 and (flow * costs).sum() == min_cost


def test_grouping_equal_cost_shards_preserves_optimal_cost():
    rng = np.random.default_rng(2)
    for _ in range(60):
        supply, demand = (rng.integers(1, 50, rng.integers(0, 9)) for _ in range(2))
        racks = np.ix_(
            rng.integers(3, size=len(supply)), rng.integers(3, size=len(demand))
        )
        costs, target_offset = rng.integers(9, size=(3, 3))[racks], len(supply)
        flow = np.zeros_like(costs)
        for source, target, amount in min_cost_transfers(
            dict(enumerate(supply)),
            dict(enumerate(demand, target_offset)),
            lambda source, target: costs[source, target - target_offset],
        ):
            flow[source, target - target_offset] += amount
        ungrouped_flow = min_cost_flow(supply, demand, costs)
        assert (flow.sum(axis=1) <= supply).all() and (flow.sum(axis=0) <= demand).all()
        assert (flow.sum(), (flow * costs).sum()) == (
            ungrouped_flow.sum(),
            (ungrouped_flow * costs).sum(),
        )


def test_large_scale_out_keeps_transfers_rack_local():
    blocks = [Block(i % 4000, "s", i, 0, 10) for i in range(4000 * 20)]
    transfers = plan_transfers(
        blocks,
        [160] * 5000,
        lambda source, target: 1 if source % 8 == target % 8 else 4,
    )
    assert Counter(transfers.values()) == dict.fromkeys(range(4000, 5000), 16)
    assert all(block.shard % 8 == target % 8 for block, target in transfers.items())


def test_transfers_use_lowest_cost_routes():
    blocks = [Block(i % 2, f"s{i % 2}", i, 0, 10) for i in range(200)]
    transfers = plan_transfers(
        blocks, [500] * 4, lambda source, target: 1 if source + target == 3 else 5
    )
    assert Counter((block.shard, target) for block, target in transfers.items()) == {
        (0, 3): 50,
        (1, 2): 50,
    }


def test_scale_out_minimizes_moved_bytes_and_scale_in_drains_shards(spark, tmp_path):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(5, 40)) for _ in range(4000)]
    docs_df = frame(spark, TEXT_SCHEMA, enumerate([*texts, *texts[:200]]))
    old_shards = write_shards(docs_df, str(tmp_path / "four"), 4)
    reshard(old_shards, str(tmp_path / "five"), 5)
    new_shards = ShardSet.open(spark, str(tmp_path / "five"))
    before, after = (
        {row.doc_id: row for row in shards.read().collect()}
        for shards in (old_shards, new_shards)
    )

    target_size = sizes(before.values()).total() / 5
    assert list(sizes(after.values()).values()) == pytest.approx(
        [target_size] * 5, rel=0.02
    )
    moved_bytes = sum(
        row.size for doc_id, row in after.items() if row.shard != before[doc_id].shard
    )
    assert moved_bytes == new_shards.moved_bytes == sizes(after.values())[4]
    assert (
        len(new_shards.segments.keys() & old_shards.segments.keys())
        >= len(old_shards.segments) / 2
    )
    assert len({(row.text, row.shard) for row in after.values()}) == len(set(texts))
    assert_contiguous_slots(after.values())

    two_shard_df = reshard(new_shards, str(tmp_path / "two"), [3, 0, 2]).read()
    assert sizes(two_shard_df.collect()) == pytest.approx(
        {0: 3 * target_size, 2: 2 * target_size}, rel=0.02
    )
    assert_rows_equal(two_shard_df.select("doc_id", "text"), docs_df)


def test_splits_duplicate_group_larger_than_a_shard(spark, tmp_path):
    rng = random.Random(3)
    texts = [generate_text(rng, 10) for _ in range(4000)] + [
        generate_text(rng, 10)
    ] * 2000
    old_shards = write_shards(
        frame(spark, TEXT_SCHEMA, enumerate(texts)), str(tmp_path / "old"), 3
    )
    rows = reshard(old_shards, str(tmp_path / "new"), 8).read("doc_id").collect()
    assert list(sizes(rows).values()) == pytest.approx(
        [sizes(rows).total() / 8] * 8, rel=0.03
    )
    assert_contiguous_slots(rows)


@pytest.mark.parametrize("count", [0, 1, 30])
def test_reshard_handles_edge_case_rows_and_small_inputs(spark, tmp_path, count):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no key"),
        (3, "twice"),
        (3, "twice"),
    ]
    rows = [(doc_id, text, "mine", "also") for doc_id, text in edge_cases][:count]
    docs_df = frame(
        spark, f"{TEXT_SCHEMA}, block string, `doc.x` string, shard string", rows
    )
    old_shards = write_shards(docs_df, str(tmp_path / "old"), 3)
    for n_shards in (2, 3):
        result_df = reshard(
            old_shards, str(tmp_path / f"new{n_shards}"), n_shards
        ).read()
        expected = [(*row, len((row[1] or "").encode()) + 1) for row in rows]
        assert_rows_equal(result_df.drop("shard", "slot"), expected)
        assert all(0 <= row.shard < n_shards for row in result_df.collect())
        assert_contiguous_slots(result_df.collect())
