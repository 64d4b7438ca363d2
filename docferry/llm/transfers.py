"""Plan block transfers between shards using minimum-cost flow."""

from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# A transfer is complete once its remainder is at most this fraction of the mean shard size.
TOLERANCE = 0.002
# Blocks above this fraction of the mean shard size are too coarse to fill a transfer accurately.
_LARGE_BLOCK_FRACTION = 0.1


class Block(NamedTuple):
    """A group of rows transferred as a unit. Blocks in the same segment share files."""

    shard: int
    segment: str
    block: int
    piece: int
    size: int


def min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Compute the minimum-cost maximum flow as a matrix indexed by source and sink.

    Uses successive shortest paths. Augmenting paths may cancel earlier flow through negative-cost
    reverse edges, so they are found with Bellman-Ford. Amounts and costs are integers.
    """
    supply, demand = supply.copy(), demand.copy()
    flow = np.zeros(costs.shape, np.int64)
    while supply.any() and demand.any():
        source_dist = np.where(supply > 0, 0.0, np.inf)
        sink_dist = np.full(len(demand), np.inf)
        prev_sink = np.full(len(supply), -1)
        prev_source = np.zeros(len(demand), int)
        while True:
            forward = source_dist[:, None] + costs
            improved = forward.min(axis=0) < sink_dist
            if not improved.any():
                break
            sink_dist = forward.min(axis=0)
            prev_source = np.where(improved, forward.argmin(axis=0), prev_source)
            backward = np.where(flow > 0, sink_dist - costs, np.inf)
            prev_sink = np.where(
                backward.min(axis=1) < source_dist, backward.argmin(axis=1), prev_sink
            )
            source_dist = np.minimum(source_dist, backward.min(axis=1))
        sinks = [np.where(demand > 0, sink_dist, np.inf).argmin()]
        while prev_sink[prev_source[sinks[-1]]] >= 0:
            sinks.append(prev_sink[prev_source[sinks[-1]]])
        sources = prev_source[sinks]
        sinks = np.array(sinks)
        reverse_edges = sources[:-1], sinks[1:]
        amount = min(supply[sources[-1]], demand[sinks[0]], *flow[reverse_edges])
        flow[sources, sinks] += amount
        flow[reverse_edges] -= amount
        supply[sources[-1]] -= amount
        demand[sinks[0]] -= amount
    return flow


def min_cost_transfers(
    surplus: Mapping[int, int],
    deficit: Mapping[int, int],
    cost: Callable[[int, int], int],
) -> Iterator[tuple[int, int, int]]:
    """Yield minimum-cost (source, target, amount) transfers from overfull to underfull shards.

    Shards with identical transfer costs, such as those on one rack, are grouped into one node, so
    the flow network scales with the number of groups rather than the number of shards.
    """
    source_groups = defaultdict(deque)
    target_groups = defaultdict(deque)
    for source in surplus:
        source_groups[tuple([cost(source, target) for target in deficit])].append(
            source
        )
    for target, target_costs in zip(deficit, zip(*source_groups)):
        target_groups[target_costs].append(target)
    remaining = {**surplus, **deficit}
    sides = (list(source_groups.values()), list(target_groups.values()))
    supply, demand = (
        np.int64([sum(map(remaining.get, group)) for group in side]) for side in sides
    )
    costs = (
        np.int64(list(target_groups)).reshape(len(target_groups), len(source_groups)).T
    )
    flow = min_cost_flow(supply, demand, costs)
    for edge in zip(*np.nonzero(flow)):
        groups, unassigned_flow = [side[i] for side, i in zip(sides, edge)], int(
            flow[edge]
        )
        while unassigned_flow:
            source, target = (group[0] for group in groups)
            amount = min(unassigned_flow, remaining[source], remaining[target])
            yield source, target, amount
            unassigned_flow -= amount
            for group in groups:
                remaining[group[0]] -= amount
                if not remaining[group[0]]:
                    group.popleft()


def plan_transfers(
    blocks: Sequence[Block], capacities: Sequence[int], cost: Callable[[int, int], int]
) -> dict[Block, int]:
    """Map each moved block to its target shard, so that shard ``n`` holds about ``capacities[n]``.

    Only data in excess of a shard's capacity is moved, and shards with no entry in ``capacities``
    are drained. The flow determines how many bytes move between each pair of shards. Each transfer
    is then filled with whole blocks, taken from as few segments as possible.
    """
    num_shards = len(capacities)
    mean_capacity = sum(capacities) / num_shards
    free_bytes = np.zeros(
        max([num_shards, *(block.shard + 1 for block in blocks)]), np.int64
    )
    free_bytes[:num_shards] = capacities
    active_shards = np.flatnonzero(free_bytes)
    assignments = {}

    def assign_greedily(unassigned: list[Block], tolerance: float) -> None:
        for block in sorted(unassigned, key=lambda block: (-block.size, block)):
            most_free_shard = active_shards[free_bytes[active_shards].argmax()]
            fits = free_bytes[block.shard] + tolerance >= min(
                block.size, free_bytes[most_free_shard]
            )
            assignments[block] = (
                block.shard
                if fits and block.shard in active_shards
                else int(most_free_shard)
            )
            free_bytes[assignments[block]] -= block.size

    assign_greedily(
        [
            block
            for block in blocks
            if block.size > _LARGE_BLOCK_FRACTION * mean_capacity
        ],
        0,
    )
    blocks_by_shard = defaultdict(list)
    for block in sorted(set(blocks) - set(assignments)):
        blocks_by_shard[block.shard].append(block)
        free_bytes[block.shard] -= block.size
    surplus = {
        shard: -free for shard, free in enumerate(free_bytes.tolist()) if free < 0
    }
    deficit = {
        shard: free for shard, free in enumerate(free_bytes.tolist()) if free > 0
    }
    for source, target, amount in min_cost_transfers(surplus, deficit, cost):
        for block in _take_blocks(
            blocks_by_shard[source], amount, TOLERANCE * mean_capacity
        ):
            assignments[block] = target
            free_bytes[source] += block.size
            free_bytes[target] -= block.size

    overflow_blocks = []
    for source in surplus:
        candidates = blocks_by_shard[source]
        while candidates and (
            free_bytes[source] < -TOLERANCE * mean_capacity
            or source not in active_shards
        ):
            overflow_blocks.append(candidates.pop(0))
            free_bytes[source] += overflow_blocks[-1].size
    assign_greedily(overflow_blocks, TOLERANCE * mean_capacity)
    return {
        block: shard for block, shard in assignments.items() if shard != block.shard
    }


def _take_blocks(
    candidates: list[Block], byte_budget: int, tolerance: float
) -> list[Block]:
    """Remove and return the first blocks in ``candidates`` that fit within ``byte_budget``."""
    selected, index = [], 0
    while byte_budget > tolerance and index < len(candidates):
        if candidates[index].size <= byte_budget:
            selected.append(candidates.pop(index))
            byte_budget -= selected[-1].size
        else:
            index += 1
    return selected
