"""Best-fit-decreasing bin packing over a histogram of item sizes.

Equal-sized items go into the same best-fit bin until no more fit, so a whole run is assigned in
one step. The result is the same as placing items one by one, but the cost depends on the number
of distinct sizes rather than the number of items.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from math import sumprod
from typing import NamedTuple

# The minimum capacity search has a relative precision of 1 / _CAPACITY_STEPS.
_CAPACITY_STEPS = 100_000


class BinAssignment(NamedTuple):
    """Assigns ``length`` items of size ``sizes[kind]``, starting at item ``first``, to ``bin``."""

    kind: int
    first: int
    length: int
    bin: int


class _Node(NamedTuple):
    key: tuple[int, int]
    left: "_Node | None"
    right: "_Node | None"
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    """Build a node from two subtrees, rotating if their heights differ by two."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(left.key, outer, _make_node(key, inner, right))
        return _make_node(
            inner.key,
            _make_node(left.key, outer, inner.left),
            _make_node(key, inner.right, right),
        )
    if _height(right) > _height(left) + 1:
        outer, inner = right.right, right.left
        if _height(outer) >= _height(inner):
            return _make_node(right.key, _make_node(key, left, inner), outer)
        return _make_node(
            inner.key,
            _make_node(key, left, inner.left),
            _make_node(right.key, inner.right, outer),
        )
    return _make_node(key, left, right)


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _make_node(key, None, None)
    if key < node.key:
        return _rebalance(node.key, _insert(node.left, key), node.right)
    return _rebalance(node.key, node.left, _insert(node.right, key))


def _find_ceiling(node: _Node | None, min_free_space: int) -> tuple[int, int] | None:
    best = None
    while node:
        best, node = (
            (node.key, node.left)
            if node.key[0] >= min_free_space
            else (best, node.right)
        )
    return best


def _delete(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key < node.key:
        return _rebalance(node.key, _delete(node.left, key), node.right)
    if key > node.key:
        return _rebalance(node.key, node.left, _delete(node.right, key))
    if node.right is None:
        return node.left
    successor = _find_ceiling(node.right, 0)
    return _rebalance(successor, node.left, _delete(node.right, successor))


class OpenBins:
    """An AVL tree of open bins, ordered by free space."""

    def __init__(self) -> None:
        self._root = None

    @property
    def height(self) -> int:
        """The tree height, which bounds the number of steps in a search."""
        return _height(self._root)

    def add(self, free_space: int, bin_id: int) -> None:
        """Add an open bin."""
        self._root = _insert(self._root, (free_space, bin_id))

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin, if any, as ``(free_space, bin_id)``; ties go to the lowest ID."""
        best_fit = _find_ceiling(self._root, size)
        if best_fit:
            self._root = _delete(self._root, best_fit)
        return best_fit


def best_fit_decreasing(
    sizes: Sequence[int], counts: Sequence[int], capacity: int
) -> Iterator[BinAssignment]:
    """Pack items given ``sizes`` in descending order. Each oversized item gets its own bin."""
    bins, n_bins = OpenBins(), 0
    for size_index, (size, count) in enumerate(zip(sizes, counts, strict=True)):
        n_placed = 0
        while n_placed < count:
            free_space, bin_id = bins.take_tightest(size) or (capacity, n_bins)
            n_bins = max(n_bins, bin_id + 1)
            run_length = min(count - n_placed, max(free_space // size, 1))
            yield BinAssignment(size_index, n_placed, run_length, bin_id)
            n_placed += run_length
            if free_space > run_length * size:
                bins.add(free_space - run_length * size, bin_id)


def smallest_capacity(sizes: Sequence[int], counts: Sequence[int], n_bins: int) -> int:
    """Find the smallest capacity that fits the items in ``n_bins`` bins, roughly balancing them."""
    total = sumprod(sizes, counts)
    remaining_bins = n_bins
    # Items larger than the mean load get their own bins; the rest are spread over the others.
    for size, count in zip(sizes, counts, strict=True):
        if size * remaining_bins <= total:
            break
        total = total - size * count
        remaining_bins = remaining_bins - count
    lower_bound = max(-(-total // remaining_bins), 1)
    step = lower_bound // _CAPACITY_STEPS + 1

    def fits(n_steps: int) -> bool:
        assignments = best_fit_decreasing(sizes, counts, lower_bound + n_steps * step)
        return all(assignment.bin < n_bins for assignment in assignments)

    max_steps = 1
    while not fits(max_steps):
        max_steps *= 2
    return lower_bound + step * bisect_left(
        range(max_steps), True, lo=max_steps // 2, key=fits
    )
