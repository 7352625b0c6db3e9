"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

Trie nodes are traversed in pairs. Descending into children with different bits adds one to a
pair's distance, and a pair that exceeds the maximum distance is pruned along with its subtrees.

Near the root no pair exceeds that distance yet, so nothing can be pruned. However, when split into
`d + n` bit blocks, two fingerprints within distance `d` match on at least `n`. One trie is built
for each choice of `n` leading blocks, which must match exactly. From there, Spark expands node
pairs until they fit in a task, and each task finishes the traversal locally.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from waybill.session import materialize, release

MAX_PAIR_SIZE = 50_000

# Key for a pair of nodes in one trie. `low` and `high` are their `depth`-bit prefixes, low <= high.
_NODE_PAIR_COLUMNS = ["trie", "depth", "low", "high"]
_BITS_PER_SHUFFLE = 3
_MAX_LEADING_BLOCKS = 3
_FRONTIER_SIZE = 1 << 16
_FOREST_SIZE = 1 << 16


def find_hamming_links(
    points: DataFrame, max_distance: int, max_pair_size: int = MAX_PAIR_SIZE
) -> DataFrame:
    """Return links (`one`, `other`) that transitively connect all pairs within `max_distance`.

    `points` must have one `id` per distinct `fingerprint`. Each task emits a spanning forest of its
    matches, so a dense cluster yields roughly one link per member. No task receives a node pair
    containing more than `max_pair_size` fingerprints.
    """
    if not 0 <= max_distance <= 32 or max_pair_size < 2:
        raise ValueError(
            "max_distance must be from 0 to 32 and max_pair_size at least 2"
        )
    n_leading = _choose_leading_block_count(points.count(), max_distance, max_pair_size)
    n_blocks = max_distance + n_leading
    keys = [
        _permute_blocks(leading, n_blocks)
        for leading in combinations(range(n_blocks), n_leading)
    ]
    depth = n_leading * (64 // n_blocks)
    root = shiftrightunsigned("key", 64 - depth)
    members = points.select(
        "id", posexplode(array(*keys)).alias("trie", "key")
    ).withColumns({"depth": lit(depth), "low": root, "high": root})

    ready, materialized = [], []
    while True:
        pair_sizes = members.groupBy(_pair_hash()).count()
        oversized_pairs = materialize(
            pair_sizes.filter(col("count") > max_pair_size).select("pair")
        )
        materialized.append(oversized_pairs)
        if depth == 64 or oversized_pairs.isEmpty():
            break
        join_condition = _pair_hash() == col("pair")
        ready.append(members.join(oversized_pairs, join_condition, "left_anti"))
        n_bits = min(_BITS_PER_SHUFFLE, 64 - depth)
        to_expand = members.join(oversized_pairs, join_condition, "left_semi")
        members = materialize(
            _expand_node_pairs(to_expand, depth, n_bits, max_distance)
        )
        depth = depth + n_bits
        materialized.append(members)

    links = materialize(
        reduce(DataFrame.unionByName, ready, members)
        .repartition(*_NODE_PAIR_COLUMNS)
        .sortWithinPartitions(*_NODE_PAIR_COLUMNS, "key")
        .mapInArrow(
            partial(_link_partition, max_distance=max_distance), "one long, other long"
        )
    )
    release(*materialized)
    return links


def _choose_leading_block_count(
    n_points: int, max_distance: int, max_pair_size: int
) -> int:
    """Return the fewest leading blocks for which an average node fits comfortably in a task."""
    for n_leading in range(1, _MAX_LEADING_BLOCKS):
        if (
            2 * (n_points >> n_leading * (64 // (max_distance + n_leading)))
            <= max_pair_size
        ):
            return n_leading
    return _MAX_LEADING_BLOCKS


def _permute_blocks(leading: Sequence[int], n_blocks: int) -> Column:
    """Move the fingerprint's `leading` blocks to the high bits, preserving Hamming distances."""
    width = 64 // n_blocks
    # Leftover bits that do not fill a block move to the low end.
    remainder = 64 - width * n_blocks
    key = (
        shiftrightunsigned("fingerprint", 64 - remainder)
        if remainder
        else lit(0).cast("long")
    )
    order = [*leading, *(block for block in range(n_blocks) if block not in leading)]
    for position, block in enumerate(order):
        left_aligned = shiftleft("fingerprint", 64 - width * (block + 1))
        block_bits = shiftrightunsigned(left_aligned, 64 - width)
        key = key.bitwiseOR(shiftleft(block_bits, 64 - width * (position + 1)))
    return key


def _pair_hash() -> Column:
    return xxhash64(*_NODE_PAIR_COLUMNS).alias("pair")


def _expand_node_pairs(
    members: DataFrame, depth: int, n_bits: int, max_distance: int
) -> DataFrame:
    """Expand node pairs by `n_bits` levels, keeping pairs of non-empty nodes within `max_distance`."""
    other_prefix = col("low").bitwiseXOR(col("high"))
    other_prefix = other_prefix.bitwiseXOR(shiftrightunsigned("key", 64 - depth))
    candidates = array(
        *[
            shiftleft(other_prefix, n_bits).bitwiseOR(child)
            for child in range(1 << n_bits)
        ]
    )
    prefix = shiftrightunsigned("key", 64 - depth - n_bits)
    low = least(prefix, "facing")
    high = greatest(prefix, "facing")
    children = (
        members.withColumn("facing", explode(candidates))
        .filter(bit_count(prefix.bitwiseXOR(col("facing"))) <= max_distance)
        .withColumns({"depth": lit(depth + n_bits), "low": low, "high": high})
    )
    both_exist = bool_or(prefix == col("low")) & bool_or(prefix == col("high"))
    pairs = (
        children.groupBy(_pair_hash())
        .agg(both_exist.alias("exists"))
        .filter(col("exists"))
    )
    return children.join(pairs, _pair_hash() == col("pair"), "left_semi").drop("facing")


def _link_partition(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_pair(batches):
        keys = batch["key"].to_numpy().view(np.uint64)
        depths = batch["depth"].to_numpy().astype(np.uint64)
        starts = _find_pair_starts(batch)
        ends = np.append(starts[1:], len(batch))
        prefixes = keys >> (64 - depths)
        in_first_node = prefixes == np.repeat(prefixes[starts], ends - starts)
        splits = starts + np.add.reduceat(in_first_node.astype(np.int64), starts)
        distances = np.bitwise_count(prefixes[starts] ^ prefixes[ends - 1])
        pairs = np.array(
            [starts, splits, np.where(distances > 0, splits, starts), ends, distances]
        )
        roots = [
            (int(depth), pairs[:, depths[starts] == depth])
            for depth in np.unique(depths)
        ]

        labels = np.arange(len(batch))
        for left, right in find_close_leaf_pairs(keys, roots, max_distance):
            labels = _union_components(labels, left, right)
        linked = np.flatnonzero(labels != np.arange(len(batch)))
        ids = batch["id"].to_numpy()
        yield pa.record_batch({"one": ids[linked], "other": ids[labels[linked]]})


def find_close_leaf_pairs(
    keys: np.ndarray, roots: Iterable[tuple[int, np.ndarray]], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of `keys` within `max_distance`, searching the node pairs in `roots`.

    A node is a sorted range of `keys`. Each root is a depth and a five-row array: the start and end
    of the first node, the start and end of the second, and their prefix distance. The traversal is
    depth-first and chunked, so memory use is independent of the number of pairs.
    """
    zero_prefix_sums = {}
    stack = list(roots)
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _FRONTIER_SIZE:
            stack += [(depth, half.copy()) for half in np.array_split(pairs, 2, axis=1)]
            continue
        a, a_end, b, b_end, _ = pairs
        # If both nodes hold a single key, compare the keys directly instead of descending.
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[is_leaf_pair], b[is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        if depth not in zero_prefix_sums:
            is_zero = keys >> np.uint64(63 - depth) & np.uint64(1) == 0
            zero_prefix_sums[depth] = np.r_[0, np.cumsum(is_zero)].astype(np.int32)
        n_zeros = zero_prefix_sums[depth]
        a, a_end, b, b_end, distances = pairs[:, ~is_leaf_pair].astype(np.int32)
        a_split = a + n_zeros[a_end] - n_zeros[a]
        b_split = b + n_zeros[b_end] - n_zeros[b]
        children = np.concatenate(
            [
                [a, a_split, b, b_split, distances],
                [a_split, a_end, b_split, b_end, distances],
                [a, a_split, b_split, b_end, distances + 1],
                [a_split, a_end, b, b_split, distances + 1],
            ],
            axis=1,
        )
        a, a_end, b, b_end, distances = children
        is_candidate = (
            (a < a_end) & (b < b_end) & (a <= b) & (distances <= max_distance)
        )
        stack.append((depth + 1, children[:, is_candidate]))


def _union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components linked by `left` and `right`, labeling each with its smallest index."""
    while len(unmerged := np.flatnonzero(labels[left] != labels[right])):
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _rebatch_by_pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no node pair is split across batches."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _FOREST_SIZE:
            combined = pa.concat_batches(buffer)
            last_start = _find_pair_starts(combined)[-1]
            if last_start:
                yield combined[:last_start]
            buffer = [combined[last_start:]]
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _find_pair_starts(batch: pa.RecordBatch) -> np.ndarray:
    pair_keys = np.array([batch[name].to_numpy() for name in _NODE_PAIR_COLUMNS])
    return np.flatnonzero(
        np.r_[True, (pair_keys[:, 1:] != pair_keys[:, :-1]).any(axis=0)]
    )
