"""Bin packing using bin completion (Korf, 2002), for the bounded number of items handled by one task.

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a time, starting
from the largest remaining item. It tries only undominated completions, fullest first, and prunes a branch as soon as it
wastes too much capacity to use fewer bins than the incumbent.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence

Bin = Sequence[int]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(index)
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, based on total item size plus unavoidable waste.

    Unavoidable waste is the space beside large items that smaller items could not fill even if they were split.
    """
    sorted_sizes = sorted(sizes)
    waste = small_total = small_index = 0
    for large_size in reversed(
        sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]
    ):
        while sorted_sizes[small_index] <= capacity - large_size:
            small_total = small_total + sorted_sizes[small_index]
            small_index = small_index + 1
        waste += max(0, capacity - large_size - small_total)
        small_total = max(0, small_total - (capacity - large_size))
    return -(-(sum(sorted_sizes) + waste) // capacity)


class _SearchState:
    """Tracks the unassigned items and the remaining step budget of the search."""

    def __init__(self, sizes: Iterable[int], capacity: int, steps: int):
        self.counts = Counter(sizes)
        self.capacity = capacity
        self.steps = steps
        self.sizes = sorted(self.counts)

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Bin) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def _subset_sums(self, max_sum: int) -> list[int]:
        """Return bitsets of reachable subset sums up to ``max_sum``; entry ``k`` uses the ``k`` smallest sizes.

        The list ends once larger sizes cannot add a new sum.
        """
        sums, full_mask = [1], (2 << max_sum) - 1
        for size in self.sizes:
            if sums[-1] >> size == full_mask >> size:
                break
            reachable = sums[-1]
            for _ in range(min(self.counts[size], max_sum // size)):
                reachable |= reachable << size & full_mask
            sums.append(reachable)
        self.steps -= len(sums) // 16
        return sums

    def _subsets(
        self, total: int, num_sizes: int, sums: list[int]
    ) -> Iterator[tuple[int, ...]]:
        """Yield the item subsets that sum to ``total`` using the ``num_sizes`` smallest sizes, larger items first."""
        if not total:
            yield ()
        for index in reversed(range(min(num_sizes, bisect_right(self.sizes, total)))):
            self.steps -= 1
            if self.steps < 0 or not sums[min(index + 1, len(sums) - 1)] >> total & 1:
                return
            size = self.sizes[index]
            smaller_sums = sums[min(index, len(sums) - 1)]
            for copies in range(min(self.counts[size], total // size), 0, -1):
                if smaller_sums >> total - copies * size & 1:
                    for rest in self._subsets(total - copies * size, index, sums):
                        yield (size,) * copies + rest

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an excluded item could be added, replace a smaller item, or replace several no larger in sum."""
        used = Counter(completion)

        def has_excluded_in_range(low: int, high: int) -> bool:
            indices = range(
                bisect_left(self.sizes, low), bisect_right(self.sizes, high)
            )
            return any(
                self.counts[self.sizes[index]] > used[self.sizes[index]]
                for index in indices
            )

        subset_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= subset_sums << size
            subset_sums |= multi_item_sums | 1 << size
        if any(has_excluded_in_range(size + 1, size + waste) for size in (0, *used)):
            return True
        while multi_item_sums:
            total = multi_item_sums.bit_length() - 1
            if has_excluded_in_range(total, total + waste):
                return True
            multi_item_sums ^= 1 << total
        return False

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest remaining item, fullest first.

        A yielded bin's items stay removed from the search state until the generator resumes.
        """
        largest = self.sizes[-1]
        self.take([largest])
        free_space = self.capacity - largest
        sums = self._subset_sums(free_space)
        untried_sums = sums[-1]
        while (
            untried_sums
            and self.steps > 0
            and free_space - (total := untried_sums.bit_length() - 1) <= max_waste
        ):
            untried_sums ^= 1 << total
            for completion in self._subsets(total, len(self.sizes), sums):
                self.steps -= 1 + len(completion)
                if not self._is_dominated(completion, free_space - total):
                    self.take(completion)
                    yield largest, *completion
                    self.put_back(completion)
        self.put_back([largest])


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items with sizes from 1 to ``capacity`` into bins.

    The result never uses more bins than best-fit decreasing, and is optimal unless ``max_steps`` is exhausted.
    """
    best, min_bins, total = (
        best_fit_decreasing(sizes, capacity),
        lower_bound(sizes, capacity),
        sum(sizes),
    )
    state = _SearchState(sizes, capacity, max_steps)

    def get_max_waste() -> int:
        return (len(best) - 1) * capacity - total

    path = []
    stack = [(state.completions(get_max_waste()), 0)]
    while stack and len(best) > min_bins and state.steps > 0:
        candidates, waste = stack[-1]
        del path[len(stack) - 1 :]
        if (bin_items := next(candidates, None)) is None:
            stack.pop()
        elif (waste := waste + capacity - sum(bin_items)) <= get_max_waste():
            path.append(bin_items)
            if state.sizes:
                stack.append((state.completions(get_max_waste() - waste), waste))
            else:
                best = list(path)
    return best


def place_items(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[tuple[int, int]]:
    """Return each item's bin index and its offset within that bin."""
    placements = defaultdict(deque)
    for bin_id, bin_items in enumerate(complete_bins(sizes, capacity, max_steps)):
        offset = 0
        for size in bin_items:
            placements[size].append((bin_id, offset))
            offset += size
    return [placements[size].popleft() for size in sizes]
