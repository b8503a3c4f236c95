"""An adaptive radix tree over byte strings.

A node's children sit in one of three layouts, which grows with their number: up
to 16 in a short sorted list, up to 48 behind an index of all byte values, or one
slot for each byte value. A chain of nodes with one child each is a single node
that holds the bytes of the whole path.
"""

from __future__ import annotations

from bisect import bisect_left


class Few:
    """Up to 16 children, sorted by their byte."""

    __slots__ = ("bytes", "nodes")

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte):
        i = bisect_left(self.bytes, byte)
        return self.nodes[i] if i < len(self.bytes) and self.bytes[i] == byte else None

    def put(self, byte, node):
        i = bisect_left(self.bytes, byte)
        if i < len(self.bytes) and self.bytes[i] == byte:
            self.nodes[i] = node
        elif len(self.nodes) == 16:
            return moved(self, Indexed()).put(byte, node)
        else:
            self.bytes.insert(i, byte)
            self.nodes.insert(i, node)
        return self

    def items(self):
        return zip(self.bytes, self.nodes)


class Indexed:
    """Up to 48 children in order of arrival; the index has each one's place by its byte, from 1."""

    __slots__ = ("index", "nodes")

    def __init__(self):
        self.index, self.nodes = bytearray(256), []

    def get(self, byte):
        at = self.index[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte, node):
        if self.index[byte]:
            self.nodes[self.index[byte] - 1] = node
        elif len(self.nodes) == 48:
            return moved(self, Full()).put(byte, node)
        else:
            self.nodes.append(node)
            self.index[byte] = len(self.nodes)
        return self

    def items(self):
        return ((b, self.nodes[at - 1]) for b, at in enumerate(self.index) if at)


class Full:
    """A slot for every byte."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte):
        return self.nodes[byte]

    def put(self, byte, node):
        self.nodes[byte] = node
        return self

    def items(self):
        return ((b, n) for b, n in enumerate(self.nodes) if n is not None)


def moved(old, new):
    for byte, node in old.items():
        new.put(byte, node)
    return new


class Node:
    """``path`` has the bytes between the parent's path and the children, ``value`` what was stored under the whole key."""

    __slots__ = ("path", "children", "value")

    def __init__(self, path: bytes, value=None):
        self.path, self.children, self.value = path, Few(), value


def _common(a: bytes, b: bytes) -> int:
    """Length of the common start, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        """Store ``value``, which is not None, under ``key``."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.put(key[at], Node(key[at:], value))
                return
            same = _common(child.path, key[at : at + len(child.path)])
            if same < len(child.path):
                upper = Node(child.path[:same])
                child.path = child.path[same:]
                upper.children.put(child.path[0], child)
                node.children = node.children.put(key[at], upper)
                child = upper
            node, at = child, at + same
        node.value = value

    def bottom_up(self):
        """``(node, end)`` for each node after all of its children, ``end`` being the length of the key down to it."""
        stack = [(self.root, 0, False)]
        while stack:
            node, end, open_ = stack.pop()
            if open_:
                yield node, end
            else:
                stack.append((node, end, True))
                stack.extend((child, end + len(child.path), False) for _, child in node.children.items())
