"""Best-fit bin packing of token pieces into sequences, planned from a histogram of piece lengths.

The planner reads no documents: it uses at most ``capacity`` counts to allocate slots for each piece
length. Pieces are then assigned to those slots by their rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import (
    nest_input_columns,
    materialize,
    unnest_input_columns,
    with_rank,
)


class SlotRun(NamedTuple):
    """Slots for consecutively ranked pieces of one length in adjacent, equally filled sequences."""

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing on length counts, equivalent to packing pieces one at a time.

    Sequences with equal free space are processed as a group. Each length adds at most three groups,
    and filling a group leaves less than half of its free space, so the plan has
    O(capacity x log capacity) runs regardless of the number of pieces.
    """
    groups: list[tuple[int, int, int]] = []
    runs, n_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            n_remaining = count - n_placed
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                free_space, first_sequence, group_size = groups.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = n_sequences
                group_size = -(-n_remaining // (capacity // length))
                n_sequences += group_size
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(group_size, n_remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    n_placed,
                    n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += n_filled * per_sequence
            insort(
                groups, (free_space - per_sequence * length, first_sequence, n_filled)
            )
            if n_filled < group_size:
                insort(
                    groups,
                    (free_space, first_sequence + n_filled, group_size - n_filled),
                )
    return runs


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    identity: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` must have the ``identity`` columns and a ``length`` of at most ``capacity``. Existing
    columns with the output names are overwritten and others pass through. Ties on length are broken
    by a hash of the identity columns, so packing is deterministic. Duplicate rows and rows with a
    null id each get their own slot. Pieces with a null or zero length use no slot and get null
    outputs. Empty input produces empty output.
    """
    rows = materialize(
        nest_input_columns(
            pieces, length=F.greatest(F.col("length").cast("long"), F.lit(0))
        ),
        "pieces",
    )
    # Group all oversized lengths into one bin to bound the size of the histogram.
    histogram = dict(
        rows.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than {capacity} tokens."
        )
    order_columns = [f"row.{name}" for name in identity]
    ranked = with_rank(rows, "length", order_columns, sum(histogram.values()))

    histogram.pop(0, None)
    schema = ", ".join(f"{name} long" for name in SlotRun._fields)
    plan = pieces.sparkSession.createDataFrame(plan_slots(histogram, capacity), schema)
    slot = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "planned_length")),
        (F.col("length") == F.col("planned_length"))
        & (slot >= 0)
        & (slot < F.col("n_slots")),
        "left",
    )
    return unnest_input_columns(
        assigned,
        {
            "sequence_id": F.expr(
                "first_sequence + (rank - first_rank) div per_sequence"
            ),
            "offset": F.col("first_offset")
            + slot % F.col("per_sequence") * F.col("length"),
        },
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    assigned = packed.where(F.col("sequence_id").isNotNull())
    return (
        assigned.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, piece_ids: F.concat(acc, piece_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
