"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

The *Lyndon prefix* of a suffix extends to the start of the next smaller suffix. Phase one sorts the suffixes into
groups with equal Lyndon prefixes, processing groups in descending order. Phase two processes them in ascending
order and sorts each group by the smaller suffixes that follow its prefix, whose ranks are final by then.

Both phases batch consecutive independent groups into a single vectorized numpy step.
"""

import numpy as np

from viewmart.llm.arrays import lengths_to_offsets, find_runs

_MIN_LOOKAHEAD = 256


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order of the suffixes."""
    groups = _LyndonGroups(data)
    groups.descend()
    return groups.emit()


class _LyndonGroups:
    """Suffixes grouped by a shared prefix, initially one byte long.

    A group is a contiguous range of ``order``, identified by its first slot. The prefixes of the unprocessed
    suffixes partition the text and form a doubly linked list through ``left`` and ``right``. By the time a suffix
    is processed, these are its previous-smaller and next-smaller pointers, after skipping neighbours with the same
    prefix. The position after the text is a sentinel for both ends, and its group sorts below all others.
    """

    def __init__(self, data: np.ndarray):
        self.length = length = len(data)
        counts = np.bincount(data, minlength=256)
        group_starts = lengths_to_offsets(counts)[:-1]
        self.order = np.argsort(data, kind="stable")
        self.slot = np.empty(length, np.int64)
        self.slot[self.order] = np.arange(length)
        self.group = np.append(group_starts[data], -1)
        self.size = np.zeros(length, np.int64)
        self.size[group_starts[counts > 0]] = counts[counts > 0]
        self.left = np.arange(-1, length)
        self.right = np.arange(1, length + 2)
        # Number of consecutive repeats that follow a suffix's Lyndon prefix. This is less than the group size,
        # so group + repeats works as a composite sort key.
        self.repeats = np.zeros(length, np.int64)

    def descend(self) -> None:
        """Group the suffixes by Lyndon prefix, processing groups in descending order."""
        end, lookahead = self.length, _MIN_LOOKAHEAD
        while end:
            members = self._final_groups(end, lookahead)
            self._extend(*self._unlink(members))
            end -= len(members)
            lookahead = max(
                _MIN_LOOKAHEAD, lookahead // 2 + min(len(members), lookahead)
            )

    def emit(self) -> np.ndarray:
        """Return the suffix array, sorting each group by repeat count and then successor rank, lowest group first."""
        rank = self.group
        groups = rank[self.order]
        [slots] = np.nonzero(self.size[groups] > 1)
        members, groups = self.order[slots], groups[slots]
        sort_keys = groups + self.repeats[members] << 32
        successors = self.right[members]
        dependencies = rank[successors]
        dependencies = np.maximum.accumulate(
            np.where(self.size[dependencies] > 1, dependencies, -1)
        )

        n_sorted = 0
        while n_sorted < len(members):
            blocked = dependencies.searchsorted(groups[n_sorted])
            batch = slice(
                n_sorted,
                (
                    groups.searchsorted(groups[blocked])
                    if blocked < len(members)
                    else blocked
                ),
            )
            rank[
                members[batch][(sort_keys[batch] + rank[successors[batch]]).argsort()]
            ] = slots[batch]
            n_sorted = batch.stop
        self.order[rank[members]] = members
        return self.order

    def _final_groups(self, end: int, lookahead: int) -> np.ndarray:
        """Return the members of the highest groups below slot ``end``, stopping before two groups share a link."""
        start = self.group[self.order[max(end - lookahead, 0)]]
        upper = self.order[start + self.size[start] : end]
        if len(upper):
            groups = self.group[upper]
            left_groups = self.group[self.left[upper]]
            right_groups = self.group[self.right[upper]]
            max_conflict = (
                np.maximum(
                    (left_groups + 1) * (left_groups < groups),
                    (right_groups + 1) * (right_groups < groups),
                ).max()
                - 1
            )
            if max_conflict >= start:
                start = max_conflict + self.size[max_conflict]
        return np.sort(self.order[start:end])

    def _unlink(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unlink runs of adjacent members and return each run's previous smaller suffix and the run's rank."""
        heads = members
        parents = self.left[members]
        successors = self.right[members]
        [adjacent] = (parents[1:] == members[:-1]).nonzero()
        if len(adjacent):
            starts, lengths = find_runs(adjacent - np.arange(len(adjacent)))
            run_ends = (adjacent[starts] + lengths).repeat(lengths)
            self.right[members[adjacent]] = successors[adjacent] = successors[run_ends]
            self.repeats[members[adjacent]] = run_ends - adjacent
            is_head = np.ones(len(members), bool)
            is_head[adjacent + 1] = False
            heads = members[is_head]
            parents = parents[is_head]
            successors = successors[is_head]
        self.right[parents], self.left[successors] = successors, parents
        if parents[0] < 0:
            heads, parents = heads[1:], parents[1:]
        return parents, self.group[heads] + self.repeats[heads]

    def _extend(self, parents: np.ndarray, appended_ranks: np.ndarray) -> None:
        """Move suffixes whose prefix was extended into new groups at the end of their old groups."""
        sort_keys = self.group[parents] << 32 | appended_ranks
        sort_order = sort_keys.argsort()
        parents = parents[sort_order]
        sort_keys = sort_keys[sort_order]
        old_groups = sort_keys >> 32

        run_starts, n_moved = find_runs(old_groups)
        split_groups = old_groups[run_starts]
        self.size[split_groups] -= n_moved
        ends = split_groups + self.size[split_groups]
        slots = (ends - run_starts).repeat(n_moved) + np.arange(len(parents))
        run_starts, sizes = find_runs(sort_keys)
        new_groups = slots[run_starts]
        self.group[parents], self.size[new_groups] = new_groups.repeat(sizes), sizes

        free_slots = self.slot[parents]
        self.order[free_slots] = -1
        displaced = self.order[slots]
        displaced = displaced.compress(displaced >= 0)
        free_slots = free_slots.compress(free_slots < ends.repeat(n_moved))
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[slots], self.slot[parents] = parents, slots
