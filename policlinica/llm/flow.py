"""Maximum flow on small graphs, and the cut that it leaves."""

from __future__ import annotations

from collections import deque

TINY = 1e-9


class FlowGraph:
    """A directed graph with capacities, from node 0 (source) to node 1 (sink)."""

    def __init__(self, nodes: int):
        self.out: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[float] = []

    def add(self, a: int, b: int, capacity: float, back: float = 0) -> int:
        """Add an edge, with ``back`` as capacity the other way, and return its number."""
        self.out[a].append(len(self.to))
        self.out[b].append(len(self.to) + 1)
        self.to += [b, a]
        self.room += [capacity, back]
        return len(self.to) - 2

    def _levels(self) -> list[int]:
        level = [-1] * len(self.out)
        level[0] = 0
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for edge in self.out[node]:
                if self.room[edge] > TINY and level[self.to[edge]] < 0:
                    level[self.to[edge]] = level[node] + 1
                    queue.append(self.to[edge])
        return level

    def push(self) -> None:
        """Send as much more flow as fits, along shortest paths first; what flows already may be rerouted."""
        while (level := self._levels())[1] >= 0:
            tried = [0] * len(self.out)
            path: list[int] = []
            node = 0
            while True:
                if node == 1:
                    amount = min(self.room[e] for e in path)
                    for edge in path:
                        self.room[edge] -= amount
                        self.room[edge ^ 1] += amount
                    full = next(i for i, e in enumerate(path) if self.room[e] <= TINY)
                    node = self.to[path[full] ^ 1]
                    del path[full:]
                edges = self.out[node]
                while tried[node] < len(edges):
                    edge = edges[tried[node]]
                    if self.room[edge] > TINY and level[self.to[edge]] == level[node] + 1:
                        path.append(edge)
                        node = self.to[edge]
                        break
                    tried[node] += 1
                else:
                    if not path:
                        break
                    node = self.to[path.pop() ^ 1]
                    tried[node] += 1

    def source_side(self) -> list[bool]:
        """After :meth:`push`: which nodes the minimum cut leaves with the source."""
        return [level >= 0 for level in self._levels()]
