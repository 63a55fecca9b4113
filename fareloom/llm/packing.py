"""Pack pieces of tokenized documents into training sequences with little padding.

Only the histogram of piece lengths is collected to the driver. `cutting_stock` turns it into packing patterns, and each
pattern is allocated a rank range for every length it contains. A piece is then assigned to a sequence by its rank among
pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fareloom.llm.corpus import stored
from fareloom.llm.cutting_stock import Pattern, plan_bins
from fareloom.llm.tokenizing import TOKEN_DTYPE
from fareloom.operators.sizes import broadcast_if_small
from fareloom.sources.tables import create_dataframe

RANK_ALLOCATION_SCHEMA = (
    "size long, first_rank long, end_rank long, first_sequence long, sequences long"
)
PIECES_PER_RANK_PARTITION = 2**16


def _allocate_rank_ranges(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in sorted(plan.items()):
        for size, count in Counter(pattern).items():
            yield size, next_rank[size], next_rank[
                size
            ] + count * num_sequences, first_sequence, num_sequences
            next_rank[size] += count * num_sequences
        first_sequence += num_sequences


def rank_within_size(pieces: DataFrame, num_partitions: int) -> DataFrame:
    """Add a zero-based ``rank`` within each ``size``, salting each size into ``num_partitions`` ranked in parallel."""
    salted = pieces.withColumn(
        "part", pmod(xxhash64("doc_id", "start"), lit(num_partitions))
    )
    rank_offset = F.sum("count").over(Window.partitionBy("size").orderBy("part")) - col(
        "count"
    )
    partition_offsets = (
        salted.groupBy("size", "part")
        .count()
        .select("size", "part", rank_offset.alias("earlier"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("size", "part").orderBy("doc_id", "start"))
        - 1
    )
    return salted.join(partition_offsets, ["size", "part"]).select(
        *pieces.columns, (col("earlier") + local_rank).alias("rank")
    )


def pack_sequences(
    pieces: DataFrame, max_length: int = 2048, granularity: int = 4
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence. Both are zero-based and contiguous.

    ``pieces`` has one row per ``doc_id`` and ``start``, with a ``length`` of at most ``max_length``, as produced by
    `tokenizing.tokenize_documents`. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns
    are overwritten. Pieces are never split. Planning rounds lengths up to multiples of ``granularity``, which must
    divide ``max_length``: smaller values reduce padding but increase planning time.
    """
    if max_length % granularity:
        raise ValueError("the grain must divide the length of a sequence")
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    piece_sizes = pieces.select(
        "doc_id", "start", "length", ceil(col("length") / granularity).alias("size")
    )
    histogram = dict(piece_sizes.groupBy("size").count().collect())
    rank_ranges = create_dataframe(
        pieces.sparkSession,
        _allocate_rank_ranges(plan_bins(histogram, max_length // granularity)),
        RANK_ALLOCATION_SCHEMA,
    )

    ranked = rank_within_size(
        piece_sizes, max(histogram.values(), default=0) // PIECES_PER_RANK_PARTITION + 1
    )
    assignments = (
        ranked.join(broadcast_if_small(rank_ranges), "size")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) % sequences")
        )
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("doc_id", "start")
    )
    layout = assignments.select(
        "doc_id", "start", "sequence_id", (end_offset - col("length")).alias("offset")
    )
    return pieces.join(layout, ["doc_id", "start"])


def assemble_sequences(
    packed: DataFrame, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``ids`` padded to ``max_length``, and ``pieces`` metadata."""
    piece_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        rpad(
            token_ids,
            max_length * TOKEN_DTYPE.itemsize,
            lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little")),
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
