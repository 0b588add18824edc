"""SQL expression builders for per-row array operations."""

from collections.abc import Mapping

_BLOCK_SIZE = 64


def let(bindings: Mapping[str, str], body: str) -> str:
    """Wrap `body` in let bindings, in order. Each is evaluated once per row, even if referenced inside a lambda."""
    for name, value in reversed(list(bindings.items())):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def running(values: str, combine_expr: str) -> str:
    """Build a prefix scan over an int array, starting from 0, with an associative `combine_expr` such as `a + b`.

    Appending to an array copies it, so the scan runs in blocks and then applies each block's carry-in value.
    """

    def build_scan(array_expr: str) -> str:
        next_value = (
            f"aggregate(array(item), element_at(so_far, -1), (a, b) -> {combine_expr})"
        )
        return f"aggregate({array_expr}, array(0), (so_far, item) -> concat(so_far, array({next_value})))"

    block_scan = build_scan(f"slice(items, at, {_BLOCK_SIZE})")
    bindings = {
        "items": values,
        "blocks": f"transform(sequence(1, greatest(size(items), 1), {_BLOCK_SIZE}), at -> {block_scan})",
        "carried": build_scan("transform(blocks, block -> element_at(block, -1))"),
    }
    apply_carry = (
        f"(block, a) -> transform(slice(block, 2, {_BLOCK_SIZE}), b -> {combine_expr})"
    )
    return let(
        bindings,
        f"flatten(zip_with(blocks, slice(carried, 1, size(blocks)), {apply_carry}))",
    )


def complement_ranges(ranges: str, total: str) -> str:
    """Build SQL for the complement of disjoint `ranges` within [0, total). A range is a (`start`, `end`) struct."""
    gap = f"struct(coalesce(get(sorted, i - 1).end, 0) AS start, coalesce(get(sorted, i).start, {total}) AS end)"
    gaps = f"filter(transform(sequence(0, size(sorted)), i -> {gap}), gap -> gap.start < gap.end)"
    return let({"sorted": f"sort_array(coalesce({ranges}, array()))"}, gaps)
