"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled into one stream, which is repeated until it reaches its target
and split into fixed-size blocks. The van der Corput sequence, mapped through the sources'
cumulative block counts, assigns a source to each slot of the mix, and the slot's rank within that
source selects the block. Every source gets exactly its target, and every contiguous range of the
schedule approximates the target proportions, so a training run can stop at any point.

Only a few aggregates are collected to the driver, so there can be as many sources as documents.
Slot ranks have a closed form, and each stream's running totals are computed over many ranges, so
no task holds an entire source.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.corpus import (
    DOC_KEY,
    DOC_ID,
    ROW,
    TEXT,
    to_keyed_rows,
    other_columns_hash,
    staged,
)
from stayscope.operators.joins import join_lookup
from stayscope.operators.ordering import (
    with_row_number,
    running_totals,
    running_totals_by_range,
)
from stayscope.operators.ranges import RANGE
from stayscope.sources.scratch import materialize
from stayscope.sources.tables import create_local_dataframe

BLOCK_SIZE = 2048
MAX_EPOCHS = 3
SEED = 42

Weights = Mapping[str | None, float] | Callable[[Column], Column]

# Minimum number of ranges for a stream's running totals; more are used if they would be too large.
_MIN_RANGES = 256
_ROWS_PER_RANGE = 500_000
_HASH_SPACE_SIZE = 2**62
# Decimal sums are order-independent, which keeps reruns deterministic. The type has one extra
# digit of scale because Spark drops one when it subtracts two sums.
_WEIGHT_DECIMALS = 12
_WEIGHT_TYPE = f"decimal(30, {_WEIGHT_DECIMALS + 1})"
# A large source's points are distributed across tasks in contiguous runs.
_POINTS_PER_RUN = 2**16
_POINTS_PER_TASK = 2**20


def word_count(text: Column | str = TEXT) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def allocate_capped_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a materialized table of ``stream``, ``source_size`` and ``weight``.

    ``budget`` is allocated by weight. Each source is capped at ``max_epochs``, and the excess is
    redistributed. Sources reach their cap in order of size-to-weight ratio. Each capped source
    raises the budget per unit weight for the rest, so the maximum in that order is the final rate.
    """
    if min(budget, max_epochs) < 0 or not sources.filter("weight < 0").isEmpty():
        raise ValueError("Weights, budget and epochs can't be negative")
    size = F.col("source_size")
    weight = F.col("weight")
    weighted = sources.filter(weight > 0).withColumn(
        "supply", size.cast("double") / weight
    )
    cumulative = running_totals(
        weighted, [], ["supply", "stream"], ["source_size", "weight"]
    )
    remaining_budget = float(budget) - (F.col("source_size_through") - size) * float(
        max_epochs
    )
    remaining_weight = (F.col("weight_total") - F.col("weight_through")).cast(
        "double"
    ) + weight
    max_rate = F.max(
        F.array(remaining_budget / remaining_weight, remaining_budget, remaining_weight)
    )
    _, uncapped_budget, uncapped_weight = cumulative.agg(max_rate).first()[0] or (
        0.0,
        0.0,
        1.0,
    )
    return sources.withColumn(
        "target",
        F.least(weight * uncapped_budget / uncapped_weight, size * float(max_epochs)),
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing ``docs`` by source.

    A null source is treated as its own source, and documents of size 0 are never sampled.
    Duplicate rows count as separate documents. The plan depends only on the rows and the seed.
    An empty table, or one with no words, produces an empty schedule.

    Attributes:
        rows: Each document's key and its original row as a struct.
        source: The name of the source column.
        streams: One row per document, with its ``start`` offset in its source's shuffled stream.
        slots: The ``stream`` and ``block`` assigned to each ``slot`` of the schedule.
        block_size: The number of words per slot; only a source's last block can have fewer.
    """

    rows: DataFrame
    source: str
    streams: DataFrame
    slots: DataFrame
    block_size: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        budget_share: float = 1.0,
        max_epochs: float = MAX_EPOCHS,
        source: str = "source",
        size: Column | None = None,
        block_size: int = BLOCK_SIZE,
        seed: int = SEED,
    ) -> "Mix":
        """Plan a mix targeting ``budget_share`` of the corpus ``size`` (word count by default).

        ``weights`` maps sources to weights, rounded to twelve decimal places; unlisted sources get
        0. It can also be a function of a struct column with the source's ``name``, ``size`` and
        ``rank`` (zero-based, in code point order, nulls last). A null weight is treated as 0.
        """
        doc_size = F.greatest(word_count() if size is None else size, F.lit(0)).cast(
            "long"
        )
        rows = to_keyed_rows(docs, _source_name(F.col(source)), doc_size.alias("size"))
        doc_sizes = staged(rows.drop(ROW))
        sources = _build_source_table(doc_sizes, weights)
        total_size, max_source_rows = sources.agg(
            F.sum("source_size"), F.max("rows")
        ).first()
        targets = allocate_capped_targets(
            sources, budget_share * (total_size or 0), max_epochs
        )
        quotas = targets.drop("rows", "weight").withColumn("quota", F.floor("target"))
        streams = staged(
            join_lookup(
                _shuffle_streams(doc_sizes, max_source_rows or 0, seed),
                quotas,
                ["source"],
            )
        )
        slots = staged(_schedule_slots(quotas, block_size))
        return cls(rows.select(DOC_KEY, ROW), source, streams, slots, block_size)

    def schedule(self) -> DataFrame:
        """Return one row per span: ``words`` words from ``first_word``, at ``offset`` in ``slot``."""
        return self._spans().select(
            "slot",
            "offset",
            "source",
            f"{DOC_KEY}.{DOC_ID}",
            "epoch",
            "first_word",
            "words",
        )

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, and words sampled (``taken``)."""
        return self._usage().select(
            f"{DOC_KEY}.{DOC_ID}", "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Repeat each row as many times as it is sampled, preserving its full text and columns.

        A source's target may end partway through a document. That final occurrence is included
        if at least half of it is sampled.
        """
        num_repeats = F.expr("(2 * taken + size) div (2 * size)")
        sampled_by_doc = self._usage().filter("taken > 0").groupBy(DOC_KEY, "source")
        repeat_counts = sampled_by_doc.agg(
            F.sum(num_repeats).alias("times"), F.max("rows").alias("rows")
        )
        return _distribute_repeats(self.rows, self.source, repeat_counts)

    def _usage(self) -> DataFrame:
        group_cols = [
            DOC_KEY,
            "source",
            "copy",
            "rows",
            "size",
            "source_size",
            "target",
        ]
        zero_usage = self.streams.select(*group_cols, F.lit(0).alias("words"))
        spans = self._spans().select(*group_cols, "words")
        return (
            zero_usage.union(spans)
            .groupBy(*group_cols)
            .agg(F.sum("words").alias("taken"))
        )

    def _spans(self) -> DataFrame:
        """Split the streams at block boundaries and join each block to its slot."""
        last_epoch = F.expr("(quota - 1 - start) div source_size")
        begin = F.col("start") + F.col("epoch") * F.col("source_size")
        doc_epochs = (
            self.streams.filter("size > 0 AND start < quota")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
            .withColumns(
                {"begin": begin, "end": F.least(begin + F.col("size"), "quota")}
            )
        )
        blocks = F.expr(
            f"sequence(begin div {self.block_size}, (end - 1) div {self.block_size})"
        )
        block_start = F.col("block") * self.block_size
        span_start = F.greatest("begin", block_start)
        spans = doc_epochs.withColumn("block", F.explode(blocks)).withColumns(
            {
                "offset": span_start - block_start,
                "first_word": span_start - F.col("begin"),
                "words": F.least("end", block_start + self.block_size) - span_start,
            }
        )
        return spans.join(self.slots.hint("shuffle_hash"), ["stream", "block"])


def _source_name(source: Column) -> Column:
    return source.cast("string").alias("source")


def _build_source_table(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Materialize each source's size, row count and weight, with its rank as the ``stream`` id."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    nulls_last = totals.withColumn("unnamed", F.isnull("source"))
    numbered = with_row_number(nulls_last, [], ["unnamed", "source"], "number")
    sources = numbered.select(*totals.columns, (F.col("number") - 1).alias("stream"))
    if callable(weights):
        source_struct = F.expr(
            "struct(source AS name, source_size AS size, stream AS rank)"
        )
        weighted = sources.withColumn("weight", weights(source_struct))
    else:
        weight_lookup = create_local_dataframe(
            doc_sizes.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = join_lookup(sources, weight_lookup, ["source"], "left")
    weight = F.round(F.coalesce("weight", F.lit(0)), _WEIGHT_DECIMALS).cast(
        _WEIGHT_TYPE
    )
    return materialize(weighted.withColumn("weight", weight))


def _schedule_slots(quotas: DataFrame, block_size: int) -> DataFrame:
    """Assign each slot to a stream, using its rank within that stream as the block index.

    The first ``2 ** bits`` van der Corput points cover each multiple of ``2 ** -bits`` exactly
    once, so a stream assigned one point per block of its quota gets exactly that many slots.
    Unassigned points are skipped.
    """
    block_counts = quotas.selectExpr(
        "stream", f"(quota + {block_size - 1}) div {block_size} AS blocks"
    )
    total_blocks = block_counts.agg(F.sum("blocks")).first()[0] or 0
    bits = max(total_blocks.bit_length(), 1)
    run_starts = F.expr(f"sequence(low, high - 1, {_POINTS_PER_RUN})")
    points = F.expr(f"sequence(run, least(run + {_POINTS_PER_RUN}, high) - 1)")
    return (
        running_totals(block_counts.filter("blocks > 0"), [], ["stream"], ["blocks"])
        .selectExpr(
            "stream", "blocks_through - blocks AS low", "blocks_through AS high"
        )
        .withColumn("run", F.explode(run_starts))
        .repartition(total_blocks // _POINTS_PER_TASK + 1, "run")
        .withColumn("point", F.explode(points))
        .select(
            "stream",
            _count_earlier_points("low", "high", bits).alias("block"),
            _count_earlier_points("0", str(total_blocks), bits).alias("slot"),
        )
    )


def _count_earlier_points(low: str, high: str, bits: int) -> Column:
    """Count the points in ``[low, high)`` that precede ``point`` in the van der Corput sequence.

    A point precedes another if it has a 0 at their lowest differing bit. For each set bit, those
    points form an arithmetic progression, so integer division gives their count within a range.
    """

    def count_below(limit: str) -> str:
        return f"(({limit} - 1 - point % (1L << bit)) >> (bit + 1))"

    count_per_bit = f"((point >> bit) & 1) * ({count_below(high)} - {count_below(low)})"
    return F.expr(
        f"aggregate(sequence(0, {bits - 1}), 0L, (earlier, bit) -> earlier + {count_per_bit})"
    )


def _shuffle_streams(
    doc_sizes: DataFrame, max_source_rows: int, seed: int
) -> DataFrame:
    """Order each source's documents by a seeded hash and compute their start offsets."""
    distinct_docs = doc_sizes.groupBy(DOC_KEY, "source", "size").agg(
        F.count("*").alias("rows")
    )
    numbered = distinct_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "rows")))
    sort_hash = F.pmod(
        F.xxhash64(F.lit(seed), DOC_KEY, "copy"), F.lit(_HASH_SPACE_SIZE)
    )
    range_width = _HASH_SPACE_SIZE // max(
        _MIN_RANGES, max_source_rows // _ROWS_PER_RANGE
    )
    bucketed = staged(numbered.withColumn("draw", sort_hash))
    bucketed = bucketed.withColumn(RANGE, F.expr(f"draw div {range_width}"))
    cumulative = running_totals_by_range(
        bucketed, ["source"], ["draw", DOC_KEY, "size", "copy"], ["size"]
    )
    start = (F.col("size_through") - F.col("size")).alias("start")
    return cumulative.select(DOC_KEY, "source", "copy", "rows", "size", start)


def _distribute_repeats(
    keyed_rows: DataFrame, source: str, repeat_counts: DataFrame
) -> DataFrame:
    """Distribute each document's repeat count (``times``) evenly across its duplicate ``rows``."""

    def build_join_key(source_name: Column) -> Column:
        fields = F.struct(f"{DOC_KEY}.{DOC_ID}", f"{DOC_KEY}.text_hash", source_name)
        return fields.cast(
            "struct<id: bigint, text_hash: bigint, source: string>"
        ).alias("key")

    rows = keyed_rows.select(build_join_key(F.col(ROW)[source]), ROW)
    joined = rows.join(
        repeat_counts.select(build_join_key(F.col("source")), "times", "rows"), "key"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(other_columns_hash())
    )
    row_repeats = F.expr("int((times + rows - turn) div rows)")
    repeated = joined.withColumn("turn", row_number).select(
        ROW, F.explode(F.array_repeat("turn", row_repeats))
    )
    return repeated.select(f"{ROW}.*")
