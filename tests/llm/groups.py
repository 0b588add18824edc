"""Brute-force reference implementation of connected components."""

from collections.abc import Iterable, Sequence


def find_component_roots(nodes: Iterable, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots
