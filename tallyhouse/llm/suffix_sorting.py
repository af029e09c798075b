"""Deep-shallow suffix sorting within a single task.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004): multikey quicksort orders suffixes by their leading bytes, and a blind trie breaks the
remaining ties. The trie inspects only the bytes where suffixes diverge, regardless of the length
of their common prefix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

SHALLOW_BYTES = 32
_KEY_BYTES = 8


@dataclass(slots=True)
class _TrieNode:
    """A branch after `depth` common bytes. Leaves are lists of the indices of equal suffixes."""

    depth: int
    children: dict
    example: int


def sort_suffixes(suffixes: Sequence[bytes]) -> list[int]:
    """Return the indices that sort the suffixes in ascending order. The sort is stable."""
    order = []
    for group in _group_by_prefix(suffixes):
        order.extend(group if len(group) == 1 else _sort_with_trie(suffixes, group))
    return order


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8


def _group_by_prefix(suffixes: Sequence[bytes]) -> Iterator[list[int]]:
    """Yield suffix indices grouped by prefix, in ascending order, using multikey quicksort."""
    stack = [(list(range(len(suffixes))), 0)] if suffixes else []
    while stack:
        group, depth = stack.pop()
        if len(group) == 1 or depth >= SHALLOW_BYTES:
            yield group
            continue
        key_slice = slice(depth, depth + _KEY_BYTES)
        pivot = suffixes[group[len(group) // 2]][key_slice]
        less = []
        equal = []
        greater = []
        for index in group:
            key = suffixes[index][key_slice]
            (less if key < pivot else equal if key == pivot else greater).append(index)
        partitions = (greater, depth), (equal, key_slice.stop), (less, depth)
        stack += [partition for partition in partitions if partition[0]]


def _sort_with_trie(suffixes: Sequence[bytes], group: list[int]) -> Iterator[int]:
    root = {b"": [group[0]]}
    for index in group[1:]:
        _insert(root, suffixes, index)
    stack = [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
        else:
            yield from node


def _insert(root: dict, suffixes: Sequence[bytes], index: int) -> None:
    """Insert a suffix: blind-search for its nearest match, then branch at the first mismatch."""
    suffix, node = suffixes[index], root[b""]
    while isinstance(node, _TrieNode):
        node = node.children.get(suffix[node.depth : node.depth + 1]) or [node.example]
    nearest = suffixes[node[0]]
    if nearest == suffix:
        node.append(index)
        return
    depth = common_prefix_length(suffix, nearest)
    siblings = root
    byte = b""
    while isinstance(node := siblings[byte], _TrieNode) and node.depth < depth:
        siblings = node.children
        byte = suffix[node.depth : node.depth + 1]
    if not isinstance(node, _TrieNode) or node.depth > depth:
        node = siblings[byte] = _TrieNode(
            depth, {nearest[depth : depth + 1]: node}, index
        )
    node.children[suffix[depth : depth + 1]] = [index]
