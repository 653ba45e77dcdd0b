"""An adaptive radix tree over keys made of fixed-width parts.

Inner nodes grow through four layouts as children are added, and a run of
bytes without a branch is stored once as a node's path.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any

SORTED, INDEXED, DIRECT = range(3)
#: Children that a node's layout holds before it grows into the next one.
CAPACITIES = (4, 16, 48, 256)
_LAYOUTS = (SORTED, SORTED, INDEXED, DIRECT)


class Node:
    """The bytes leading to a node, what is stored there, and its children by their next byte."""

    __slots__ = ("path", "sample", "value", "size", "labels", "children", "count")

    def __init__(self, path: bytes, sample: Any, value: Any = None) -> None:
        self.path, self.sample, self.value = path, sample, value
        self.size, self.labels, self.children, self.count = 0, bytearray(), [], 0

    def child(self, byte: int) -> Node | None:
        layout = _LAYOUTS[self.size]
        if layout == DIRECT:
            return self.children[byte]
        if layout == INDEXED:
            slot = self.labels[byte]
            return self.children[slot - 1] if slot else None
        at = self.labels.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one at this byte."""
        if self.child(byte) is None:
            if self.count == CAPACITIES[self.size]:
                self._grow()
            self.count += 1
            if _LAYOUTS[self.size] == SORTED:
                at = bisect_left(self.labels, byte)
                self.labels.insert(at, byte)
                self.children.insert(at, node)
            elif _LAYOUTS[self.size] == INDEXED:
                self.children.append(node)
                self.labels[byte] = len(self.children)
            else:
                self.children[byte] = node
        elif _LAYOUTS[self.size] == DIRECT:
            self.children[byte] = node
        elif _LAYOUTS[self.size] == INDEXED:
            self.children[self.labels[byte] - 1] = node
        else:
            self.children[self.labels.find(byte)] = node

    def _grow(self) -> None:
        present = list(self.items())
        self.size += 1
        if _LAYOUTS[self.size] == INDEXED:
            self.labels, self.children = bytearray(256), [node for _, node in present]
            for slot, (byte, _) in enumerate(present, 1):
                self.labels[byte] = slot
        elif _LAYOUTS[self.size] == DIRECT:
            self.labels, self.children = bytearray(), [None] * 256
            for byte, node in present:
                self.children[byte] = node

    def items(self) -> Iterator[tuple[int, Node]]:
        """Children in the order of their bytes."""
        layout = _LAYOUTS[self.size]
        if layout == SORTED:
            yield from zip(self.labels, self.children)
        elif layout == INDEXED:
            yield from ((byte, self.children[slot - 1]) for byte, slot in enumerate(self.labels) if slot)
        else:
            yield from ((byte, node) for byte, node in enumerate(self.children) if node is not None)


def common_length(a: bytes, b: bytes, start: int = 0) -> int:
    """How many bytes ``a`` shares with ``b`` from ``start``, found by halving."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low : start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, value: Any, sample: Any) -> None:
    """Store ``value`` at ``key``.  ``sample`` describes the parts of the key;
    a node keeps that of the first key that passed it."""
    node, above, byte, at = root, None, 0, 0
    while True:
        shared = common_length(node.path, key, at)
        if shared < len(node.path):
            upper = Node(node.path[:shared], node.sample)
            upper.put(node.path[shared], node)
            node.path = node.path[shared + 1 :]
            above.put(byte, upper)
            node = upper
        at += shared
        if at == len(key):
            node.value = value
            return
        below = node.child(key[at])
        if below is None:
            node.put(key[at], Node(key[at + 1 :], sample, value))
            return
        node, above, byte, at = below, node, key[at], at + 1
