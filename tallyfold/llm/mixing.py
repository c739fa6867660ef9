"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
Slot k of the mix is assigned to the source whose cumulative weight interval contains the k-th van
der Corput point, and a source's n-th slot receives its n-th block. Any contiguous range of slots
therefore matches the target proportions to within a logarithmic number of blocks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    conv,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyfold.llm.frames import (
    column,
    row_key,
    deduplicate_by_row_key,
    materialise,
    text_or_empty,
    with_running_total,
)
from tallyfold.operators.ordering import with_row_index
from tallyfold.session import get_shuffle_partitions
from tallyfold.small_tables import collect_at_most, create_literal_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bin the unit interval into 2**12 cells so that looking up a point's source is an equi-join.
CELL_BITS = 12

SourceWeights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan. ``sizes`` has one row per input row; ``spans`` maps text to slots.

    A span is ``n_words`` words of a document starting at ``first_word``, placed at ``position`` in
    the block assigned to ``slot``. Slot numbers define the mix order and are not contiguous.
    """

    rows: DataFrame
    sizes: DataFrame
    spans: DataFrame
    id_col: str

    def usage(self) -> DataFrame:
        """Return each input row's id, size, source_size, target, sampled word count and source."""
        sampled_words = self.spans.groupBy("serial").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sizes.join(sampled_words, "serial", "left").select(
            col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, once for each time they are sampled.

        Texts are never truncated. The document that crosses its source's target is included if at
        least half of its words are sampled.
        """
        epoch_usage = self.spans.groupBy("serial", "epoch", "row_key", "size").agg(
            F.sum("n_words").alias("taken"),
            F.min(struct("slot", "position")).alias("place"),
        )
        selected = epoch_usage.filter("2 * taken >= size").select("row_key", "place.*")
        return (
            self.rows.join(selected, "row_key")
            .orderBy("slot", "position")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    seed: int = 0,
    max_sources: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated to sources by weight.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence that is cycled
    over the sources in code point order, nulls last. Each target is capped at ``max_repeats`` times
    the source's size, and the excess is redistributed to the other sources by weight. Each source
    contributes its target, rounded to whole words, and is sampled without replacement within each
    epoch. Raises an error if there are more than ``max_sources`` sources.

    Null is treated as a separate source. Texts without words are never sampled. Duplicate rows and
    rows with null ids all count. Other columns are only returned by ``documents``, where rows with
    the same id, text and source all take their values from one of those rows. Empty input produces
    an empty mix. The result depends only on the rows and the seed.
    """
    if block_words < 1 or max_repeats < 1 or budget < 0:
        raise ValueError(
            "block_words and max_repeats must be positive, and budget not negative"
        )
    spark = docs.sparkSession
    word_counts = materialise(
        docs.select(
            column(id_col).alias("id"),
            column(source_col).cast("string").alias("source"),
            regexp_count(text_or_empty(text_col), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            row_key(id_col, text_col, source_col).alias("row_key"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    source_totals = word_counts.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    sources = collect_at_most(source_totals, max_sources, "sources")
    sources.sort(key=lambda row: (row.source is None, row.source))
    targets = allocate_capped_targets(
        _resolve_source_weights([row.source for row in sources], weights),
        [max_repeats * row.size for row in sources],
        Fraction(budget) * sum(row.size for row in sources),
    )
    source_quotas = create_literal_table(
        spark,
        [
            (
                row.source,
                source_no,
                row.size,
                float(target),
                round(target),
                row.rows.bit_length() // 2,
            )
            for source_no, (row, target) in enumerate(
                zip(sources, targets, strict=True)
            )
        ],
        "name string, source_no int, source_size long, target double, quota long, stretch_bits int",
    )
    sizes = word_counts.join(
        broadcast(source_quotas), col("source").eqNullSafe(col("name"))
    )
    slots = build_slot_schedule(
        spark, [-(-round(target) // block_words) for target in targets]
    )
    spans = _blocks(sizes, block_words, seed).join(slots, ["source_no", "block"])
    return MixPlan(
        deduplicate_by_row_key(docs, id_col, text_col, source_col), sizes, spans, id_col
    )


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: Fraction
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess to entries still below their cap."""
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(active_weights.values())
    for index in sorted(
        active_weights, key=lambda index: caps[index] / active_weights[index]
    ):
        targets[index] = min(
            Fraction(caps[index]), total * active_weights[index] / remaining_weight
        )
        total -= targets[index]
        remaining_weight -= active_weights[index]
    return targets


def build_slot_schedule(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Return ``slot``, ``source_no`` and ``block``, with ``block_counts[i]`` slots for source i.

    The first 2**m van der Corput points are exactly the multiples of 2**-m, so an interval of width
    b * 2**-m contains b points. Points beyond the last interval are skipped.
    """
    bits = max(1, (sum(block_counts) - 1).bit_length())
    cell_shift = max(0, bits - CELL_BITS)
    intervals = create_literal_table(
        spark,
        [
            (cell, source_no, end - count, end)
            for source_no, (count, end) in enumerate(
                zip(block_counts, accumulate(block_counts), strict=True)
            )
            for cell in range(
                (end - count) >> cell_shift, ((end - 1) >> cell_shift) + 1
            )
        ],
        "cell long, source_no int, low long, high long",
    )
    bit_reversed = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    num_partitions = min(
        get_shuffle_partitions(spark), math.ceil(2**bits / 2**CELL_BITS)
    )
    points = spark.range(2**bits, numPartitions=num_partitions).select(
        col("id").alias("slot"),
        shiftright("id", (bits + 1) // 2).alias("stretch"),
        bit_reversed.alias("point"),
    )
    binned_points = points.withColumn("cell", shiftright("point", cell_shift))
    slots = binned_points.join(broadcast(intervals), "cell").filter(
        "point >= low AND point < high"
    )
    ranked = with_row_index(
        slots, "block", ["slot"], ranges=["stretch"], groups=["source_no"]
    )
    return ranked.select("slot", "source_no", "block")


def _resolve_source_weights(
    sources: Sequence[str | None], weights: SourceWeights
) -> list[float]:
    if isinstance(weights, Mapping):
        resolved = [weights.get(source, 0) for source in sources]
    else:
        resolved = list(islice(cycle(weights), len(sources)))
    if not weights or any(weight < 0 for weight in resolved):
        raise ValueError("give at least one weight, and none that is negative")
    return resolved


def _blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Reshuffle each source for every epoch and split it into blocks, up to its quota."""
    epochs = sequence(lit(0), expr("(quota - 1) div source_size"))
    # Range-bucket the random sort key ``draw`` into about sqrt(n) buckets for an n-document source.
    range_bucket = expr(
        "shiftleft(epoch, stretch_bits) + shiftright(draw, 63 - stretch_bits)"
    )
    shuffled = (
        sizes.filter("size > 0 AND quota > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn(
            "draw", shiftrightunsigned(xxhash64("row_key", "epoch", lit(seed)), 1)
        )
        .withColumn("stretch", range_bucket)
    )
    with_offsets = with_running_total(
        shuffled, "start", "size", ["draw", "row_key", "serial"], "stretch", "source_no"
    )
    within_quota = with_offsets.filter("start < quota").withColumn(
        "stop", expr("least(start + size, quota)")
    )
    overlapping_blocks = expr(
        f"sequence(start div {block_words}, (stop - 1) div {block_words})"
    )
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    span_end = least("stop", block_start + block_words)
    return within_quota.withColumn("block", explode(overlapping_blocks)).select(
        *("source_no", "block", "id", "source", "row_key", "serial", "size", "epoch"),
        (span_start - block_start).alias("position"),
        (span_start - col("start")).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    )
