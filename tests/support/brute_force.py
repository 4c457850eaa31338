"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

from collections.abc import Hashable, Iterable
from os.path import commonprefix


def edit_distance_up_to_one(a: str, b: str) -> int | None:
    if a == b:
        return 0
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return 1 if a[1:] == b[1:] or a[1:] == b or a == b[1:] else None


def find_connected_components(groups: Iterable[Iterable[Hashable]]) -> dict:
    """Map each node to the smallest node it is connected to through shared groups."""
    component_by_node = {}
    for group in groups:
        merged = set().union(*(component_by_node.get(node, {node}) for node in group))
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}
