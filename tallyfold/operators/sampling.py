"""Repeatable random splits, folds and batches of exact size.

Shuffling means ordering rows by a seeded hash of their unique id, so a result depends on the ids
and the seed alone, never on how a table is stored. A split or a fold is a stretch of that order.
Only the hashes at which stretches begin are looked up; a row then finds its own stretch by
comparison, and the table itself is neither sorted nor shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from tallyfold.functions.values import total
from tallyfold.operators.ordering import with_row_index
from tallyfold.session import cached, get_shuffle_partitions
from tallyfold.small_tables import collect_at_most

TRAIN, TEST = "train", "test"

KEY_BITS = 64
BITS_PER_PASS = 11
MAX_KEY_RANGES = 1_000_000

Group = tuple[Hashable, ...]
# Given the number of rows in each group, returns the sizes of each group's parts.
PartSizes = Callable[[Mapping[Group, int]], Mapping[Group, Sequence[int]]]


class _SplitPoint(NamedTuple):
    """Where a part begins: ``skip`` rows into the range of keys that starts at ``key``."""

    key: int
    skip: int


def shuffle_key(row_id: str, seed: int, draw: Column | int = 1) -> Column:
    """Return a row's place in the ``draw``-th random order of a seed, as a 64-bit number."""
    return xxhash64(lit(seed).cast("bigint"), lit(draw).cast("bigint"), row_id)


def even_part_sizes(rows: int, parts: int, first: int = 0) -> list[int]:
    """Deal rows out to parts in turn, beginning with part ``first``, and return the part sizes."""
    return [
        rows // parts + ((part - first) % parts < rows % parts) for part in range(parts)
    ]


def stratified_fold_sizes(
    class_rows: Mapping[Group, int], folds: int
) -> dict[Group, list[int]]:
    """Size the folds of each class so that they differ by one at most, in total as well.

    A group's last value is its class. The values before it name the set of folds it belongs to.
    """
    dealt: dict[Group, int] = defaultdict(int)
    sizes = {}
    for group, rows in sorted(class_rows.items()):
        sizes[group] = even_part_sizes(rows, folds, first=dealt[group[:-1]])
        dealt[group[:-1]] += rows
    return sizes


def find_split_points(keys: DataFrame, part_sizes: PartSizes) -> dict[Group, list[int]]:
    """Find the keys at which the second and later parts of each group begin.

    ``keys`` has a ``key`` column of shuffle keys; its other columns form the group. This is a
    radix selection: each pass counts rows by a few more leading bits, but only in the ranges that
    hold a cut. A trillion rows take four or five passes, and only counts leave the executors.
    """
    groups = [name for name in keys.columns if name != "key"]
    with cached(keys):
        shift = KEY_BITS - BITS_PER_PASS
        ranges = _count_ranges(keys, groups, shift)
        rows = {
            group: sum(size for _, size in found) for group, found in ranges.items()
        }
        cuts = {
            group: [
                _refine_split_point(
                    _SplitPoint(-(2 ** (KEY_BITS - 1)), start), ranges[group]
                )
                for start in accumulate(sizes[:-1])
                if start < rows[group]
            ]
            for group, sizes in part_sizes(rows).items()
        }
        while shift and (
            starts := {c.key for found in cuts.values() for c in found if c.skip}
        ):
            near = keys.filter(
                shiftright("key", shift).isin([key >> shift for key in starts])
            )
            shift = max(0, shift - BITS_PER_PASS)
            ranges = _count_ranges(near, groups, shift)
            cuts = {
                group: [
                    _refine_split_point(cut, ranges[group]) if cut.skip else cut
                    for cut in found
                ]
                for group, found in cuts.items()
            }
    return {group: [cut.key for cut in found] for group, found in cuts.items()}


def part_number(key: Column, cuts: Sequence[int]) -> Column:
    """Return the part, from 1, that a shuffle key falls in."""
    return total([lit(1), *[(key >= cut).cast("int") for cut in cuts]])


def with_train_test_split(
    rows: DataFrame, row_id: str, test_share: float, seed: int
) -> DataFrame:
    """Add ``side``: ``test`` for a random share of the rows, rounded up, and else ``train``."""
    if not 0 <= test_share <= 1:
        raise ValueError("the test share must lie between 0 and 1")

    def sizes(counts: Mapping[Group, int]) -> dict[Group, list[int]]:
        tests = {
            group: math.ceil(Fraction(str(test_share)) * n)
            for group, n in counts.items()
        }
        return {group: [test, counts[group] - test] for group, test in tests.items()}

    key = shuffle_key(row_id, seed)
    cuts = find_split_points(rows.select(key.alias("key")), sizes).get((), [])
    return rows.withColumn(
        "side", when(part_number(key, cuts) == 1, TEST).otherwise(TRAIN)
    )


def find_fold_split_points(
    rows: DataFrame, row_id: str, folds: int, seed: int, repeats: int = 1
) -> list[list[int]]:
    """Return the cuts between random folds for each repeat; repeat n uses the seed's n-th order.

    Where the rows do not divide evenly, the first folds get one more.
    """
    if folds < 2 or repeats < 1:
        raise ValueError("cross-validation needs at least two folds and one repeat")
    repeated = rows.withColumn("_repeat", explode(sequence(lit(1), lit(repeats))))
    cuts = find_split_points(
        repeated.select(
            "_repeat", shuffle_key(row_id, seed, col("_repeat")).alias("key")
        ),
        lambda counts: {
            group: even_part_sizes(count, folds) for group, count in counts.items()
        },
    )
    return [cuts.get((repeat,), []) for repeat in range(1, repeats + 1)]


def expand_kfold_splits(
    rows: DataFrame, row_id: str, folds: int, seed: int, repeats: int = 1
) -> DataFrame:
    """List every row once per ``repeat_no`` and ``fold``, with the ``side`` it is on there."""
    cuts = enumerate(
        find_fold_split_points(rows, row_id, folds, seed, repeats), start=1
    )
    held_out_by = array(
        *[part_number(shuffle_key(row_id, seed, n), found) for n, found in cuts]
    )
    side = when(col("fold") == col("_held_out_by"), TEST).otherwise(TRAIN)
    return (
        rows.select("*", posexplode(held_out_by).alias("_repeat", "_held_out_by"))
        .withColumn("fold", explode(sequence(lit(1), lit(folds))))
        .withColumn("repeat_no", col("_repeat") + 1)
        .select("repeat_no", "fold", *rows.columns, side.alias("side"))
    )


def with_stratified_fold(
    rows: DataFrame, row_id: str, label: str, folds: int, seed: int
) -> DataFrame:
    """Add a ``fold``, from 1, that balances every class; rows without a label get none."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    key = shuffle_key(row_id, seed)
    keys = rows.select(col(label).alias("label"), key.alias("key")).dropna()
    cuts = find_split_points(keys, lambda counts: stratified_fold_sizes(counts, folds))
    fold = lit(None).cast("int")
    for (value,), class_cuts in cuts.items():
        fold = when(col(label) == value, part_number(key, class_cuts)).otherwise(fold)
    return rows.withColumn("fold", fold)


def assign_shuffled_batches(
    rows: DataFrame, row_id: str, batch_size: int, epochs: int, seed: int
) -> DataFrame:
    """Repeat the rows for each ``epoch``, in a new order, with their ``slot`` and ``batch_no``."""
    if batch_size < 1 or epochs < 1:
        raise ValueError("batch size and epochs must be at least 1")
    range_bits = (16 * get_shuffle_partitions(rows.sparkSession)).bit_length()
    keyed = (
        rows.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
        .withColumn("_key", shuffle_key(row_id, seed, col("epoch")))
        .withColumn("_range", shiftright("_key", KEY_BITS - range_bits))
    )
    placed = with_row_index(
        keyed, "slot", ["_key", row_id], ranges=["_range"], groups=["epoch"]
    )
    batch_no = expr(f"slot div {batch_size}").alias("batch_no")
    return placed.select("epoch", *rows.columns, "slot", batch_no)


def _count_ranges(
    keys: DataFrame, groups: Sequence[str], shift: int
) -> dict[Group, list[tuple[int, int]]]:
    """Return each group's filled ranges of ``2 ** shift`` keys, in order, as start and size."""
    start = shiftleft(shiftright("key", shift), shift)
    counts = keys.groupBy(*groups, start.alias("start")).count()
    ranges = defaultdict(list)
    for *group, first_key, size in collect_at_most(
        counts, MAX_KEY_RANGES, "ranges of keys"
    ):
        ranges[tuple(group)].append((first_key, size))
    return {group: sorted(found) for group, found in ranges.items()}


def _refine_split_point(
    cut: _SplitPoint, ranges: Sequence[tuple[int, int]]
) -> _SplitPoint:
    """Move a cut on to the finer range that holds it."""
    skip = cut.skip
    for start, size in ranges:
        if start >= cut.key:
            if skip < size:
                return _SplitPoint(start, skip)
            skip -= size
    raise RuntimeError("the rows changed while they were being split")
