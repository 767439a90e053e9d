"""An adaptive radix tree over byte strings, with compressed paths and node layouts that grow with their children."""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import Any


class Node:
    """A run of bytes that all keys below share, the value of the key that ends there, and children by their first byte.

    Up to 16 children stand beside a searched string of their bytes, up to 48 behind a table of places, and
    more in a table of their own.
    """

    __slots__ = ("path", "value", "labels", "children")

    def __init__(self, path: bytes) -> None:
        self.path = path
        self.value: Any = None
        self.labels: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.labels is None:
            return self.children[byte]
        at = self.labels.find(byte) if len(self.children) <= 16 else self.labels[byte] - 1
        return self.children[at] if at >= 0 else None

    def put(self, child: Node) -> None:
        """Adds a child, or replaces the one with the same first byte."""
        byte = child.path[0]
        if self.labels is None:
            self.children[byte] = child
            return
        at = self.labels.find(byte) if len(self.children) <= 16 else self.labels[byte] - 1
        if at >= 0:
            self.children[at] = child
            return
        if len(self.children) == 48:
            direct: list[Node | None] = [None] * 256
            for held in self.children:
                direct[held.path[0]] = held
            direct[byte] = child
            self.labels, self.children = None, direct
            return
        if len(self.children) == 16:
            places = bytearray(256)
            for place, label in enumerate(self.labels, 1):
                places[label] = place
            self.labels = places
        self.children.append(child)
        if len(self.children) <= 16:
            self.labels.append(byte)
        else:
            self.labels[byte] = len(self.children)

    def __iter__(self) -> Iterator[Node]:
        return (child for child in self.children if child is not None)


class RadixTree:
    """Values by key. All keys together take one node per branching point and per key."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def node(self, key: bytes) -> Node:
        """The node where `key` ends, made if there is none yet."""
        node, at = self.root, 0
        while at < len(key):
            child = node.child(key[at])
            if child is None:
                child = Node(key[at:])
                node.put(child)
                return child
            if not key.startswith(child.path, at):
                shared = len(commonprefix([child.path, key[at : at + len(child.path)]]))
                upper = Node(child.path[:shared])
                child.path = child.path[shared:]
                upper.put(child)
                node.put(upper)
                child = upper
            node, at = child, at + len(child.path)
        return node

    def bottom_up(self) -> Iterator[tuple[Node, int]]:
        """Every node after its children, with the length of the key that ends there."""
        order, stack = [], [(self.root, 0)]
        while stack:
            node, end = stack.pop()
            order.append((node, end))
            stack += [(child, end + len(child.path)) for child in node]
        return reversed(order)
