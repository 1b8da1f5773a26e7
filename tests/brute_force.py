"""Brute-force reference implementations for small inputs."""

from collections.abc import Hashable, Iterable


def is_within_one_edit(first: str, second: str) -> bool:
    """Return whether two strings have a Levenshtein distance of at most one code point."""
    shorter, longer = sorted((first, second), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    component_by_node: dict[Hashable, set] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
