"""SQL text for array work inside one row that stays linear in the length of the array."""

from __future__ import annotations

#: Elements whose running total is worked out anew for each of them.
BLOCK = 128


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value`` worked out once under ``name``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def total(numbers: str) -> str:
    return f"aggregate({numbers}, 0L, (sum, x) -> sum + x)"


def totals_before(numbers: str) -> str:
    """SQL for an array with, for each of the ``numbers`` (bigint), the total of those before it.

    An array built up element by element is copied each time. So blocks are summed first, and each
    element then adds only the ones before it in its block.
    """
    own = f"slice(numbers, number * {BLOCK} + 1, {BLOCK})"
    within = let("own", own, f"transform(own, (x, i) -> before + {total('slice(own, 1, i)')})")
    blocks = f"transform(sequence(0, size(numbers) div {BLOCK}), number -> {total(own)})"
    placed = f"transform(blocks, (x, number) -> {let('before', total('slice(blocks, 1, number)'), within)})"
    return let("numbers", numbers, f"flatten({let('blocks', blocks, placed)})")
