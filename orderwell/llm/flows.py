"""Minimum-cost flow in phases of equally cheap paths, for networks of some hundred thousand links."""

from __future__ import annotations

from collections import deque


class Network:
    def __init__(self, nodes: int) -> None:
        self._from: list[list[int]] = [[] for _ in range(nodes)]
        self._to: list[int] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def link(self, a: int, b: int, room: int, cost: int = 0) -> int:
        """Add a link and return its number."""
        for start, end, free, price in ((a, b, room, cost), (b, a, 0, -cost)):
            self._from[start].append(len(self._to))
            self._to.append(end)
            self._room.append(free)
            self._cost.append(price)
        return len(self._to) - 2

    def flow(self, link: int) -> int:
        return self._room[link + 1]

    def _costs(self, source: int) -> dict[int, int]:
        """The least cost of reaching each node through links with room left."""
        cost, queue, waiting = {source: 0}, deque([source]), {source}
        while queue:
            node = queue.popleft()
            waiting.discard(node)
            for link in self._from[node]:
                end = self._to[link]
                if self._room[link] and cost[node] + self._cost[link] < cost.get(end, 1 << 62):
                    cost[end] = cost[node] + self._cost[link]
                    if end not in waiting:
                        waiting.add(end)
                        queue.append(end)
        return cost

    def _fill(self, source: int, sink: int, cost: dict[int, int]) -> None:
        """Send along cheapest paths until each has a full link; a link once given up is not tried again."""
        tried = [0] * len(self._from)
        path, node, on_path = [], source, {source}
        while True:
            if node == sink:
                amount = min(self._room[link] for link in path)
                for link in path:
                    self._room[link] -= amount
                    self._room[link ^ 1] += amount
                # Go on from the first link that is now full.
                full = next(i for i, link in enumerate(path) if not self._room[link])
                on_path.difference_update(self._to[link] for link in path[full:])
                node = self._to[path[full] ^ 1]
                del path[full:]
            elif tried[node] < len(self._from[node]):
                link = self._from[node][tried[node]]
                end = self._to[link]
                if self._room[link] and end not in on_path and cost.get(end) == cost[node] + self._cost[link]:
                    path.append(link)
                    on_path.add(end)
                    node = end
                else:
                    tried[node] += 1
            elif path:
                on_path.discard(node)
                node = self._to[path.pop() ^ 1]
                tried[node] += 1
            else:
                return

    def send(self, source: int, sink: int) -> None:
        """Send as much as fits, at the least total cost."""
        while sink in (cost := self._costs(source)):
            self._fill(source, sink, cost)
