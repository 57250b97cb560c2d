"""In-memory searches for a graph that fits in a single task. Nodes in `closed` are barriers and are never entered."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence

from runledger.operators.graphs.cycles import dfs_postorder

Successors = Mapping[str, list[str]]

# Number of origins propagated per batch, stored as one bitmask per node.
_BATCH_ORIGINS = 2048


def paths_from_each(
    successors: Successors, origins: Sequence[str], closed: set[str]
) -> Iterator[tuple]:
    """Yield `(origin, node, hops)` for the shortest path from each origin to every other reachable node."""
    for origin in origins:
        visited, frontier, hops = {origin}, {origin}, 0
        while (
            frontier := {dst for src in frontier for dst in successors.get(src, ())}
            - visited
            - closed
        ):
            visited |= frontier
            hops += 1
            yield from ((origin, node, hops) for node in frontier)


def paths_from_nearest(
    successors: Successors, origins: Sequence[str], closed: set[str]
) -> Iterator[tuple]:
    """Return `(origin, node, hops, origins)` for each reachable node. Every origin must also be in `closed`.

    Runs a multi-source breadth-first search with the origins sorted by name, so ties go to the smallest name.
    """
    queue = deque((origin, origin, 0) for origin in sorted(origins))
    nearest = {}
    unblocked_successors = {}
    while queue:
        origin, src, hops = queue.popleft()
        unblocked_successors[src] = [
            dst for dst in successors.get(src, ()) if dst not in closed
        ]
        for dst in unblocked_successors[src]:
            if dst not in nearest:
                nearest[dst] = (origin, dst, hops + 1)
                queue.append(nearest[dst])
    origin_counts = Counter()
    for offset in range(0, len(origins), _BATCH_ORIGINS):
        origin_counts.update(
            _count_origins(
                unblocked_successors, origins[offset : offset + _BATCH_ORIGINS]
            )
        )
    return ((*path, origin_counts[node]) for node, path in nearest.items())


def _count_origins(successors: Successors, origins: Sequence[str]) -> dict[str, int]:
    """Count the origins that reach each node. Uses reverse postorder, so acyclic graphs converge in one pass."""
    order = dfs_postorder(origins, successors, set())[::-1]
    masks = defaultdict(int, {origin: 1 << i for i, origin in enumerate(origins)})
    prev_masks = None
    while masks != prev_masks:
        prev_masks = dict(masks)
        for src in order:
            for dst in successors[src]:
                masks[dst] |= masks[src]
    return {node: mask.bit_count() for node, mask in masks.items()}
