"""Deep-shallow sorting of strings that share long prefixes, such as the suffixes of repetitive text."""

from __future__ import annotations

STEP = 8
SHALLOW = 32


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, found by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class BlindTrie:
    """Orders strings by the places where they first differ, skipping what they share.

    A new string runs down the branches for its letters without comparing the rest, is
    compared once with a string found there, and branches off where the two differ.
    """

    def __init__(self, strings: list[bytes]) -> None:
        self.strings, self.root = strings, None

    def letter(self, i: int, depth: int) -> int:
        text = self.strings[i]
        return text[depth] if depth < len(text) else -1

    def add(self, i: int) -> None:
        """A node is (depth, branches by letter); a leaf is a list of equal strings."""
        if self.root is None:
            self.root = [i]
            return
        node = self.root
        while isinstance(node, tuple):
            depth, branches = node
            node = branches.get(self.letter(i, depth)) or next(iter(branches.values()))
        other = node[0]
        apart = common_prefix(self.strings[i], self.strings[other])
        if len(self.strings[i]) == len(self.strings[other]) == apart:
            node.append(i)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < apart:
            above, node = (node[1], self.letter(i, node[0])), node[1][self.letter(i, node[0])]
        if isinstance(node, tuple) and node[0] == apart:
            node[1][self.letter(i, apart)] = [i]
            return
        split = (apart, {self.letter(other, apart): node, self.letter(i, apart): [i]})
        if above is None:
            self.root = split
        else:
            above[0][above[1]] = split

    def order(self) -> list[int]:
        out, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node[1][x] for x in sorted(node[1], reverse=True))
            elif node:
                out += node
        return out


def deep_shallow_order(strings: list[bytes]) -> list[int]:
    """Indices of the strings in byte order.

    Multikey quicksort splits the strings by ``STEP`` bytes at a time. Those that still
    share everything at depth ``SHALLOW`` go into a blind trie.
    """
    out: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        some, depth = stack.pop()
        if len(some) < 2:
            out += some
        elif depth >= SHALLOW:
            trie = BlindTrie(strings)
            for i in some:
                trie.add(i)
            out += trie.order()
        else:
            pivot = strings[some[len(some) // 2]][depth : depth + STEP]
            less, equal, more = [], [], []
            for i in some:
                key = strings[i][depth : depth + STEP]
                (equal if key == pivot else less if key < pivot else more).append(i)
            ended = len(pivot) < STEP
            stack += [(more, depth), (equal, SHALLOW if ended else depth + STEP), (less, depth)]
    return out
