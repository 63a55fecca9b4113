"""Benchmark contamination detection using size-partitioned MinHash containment search.

Jaccard similarity is unsuitable because it is near zero for a short item inside a long document. This module uses
*containment* instead: the fraction of an item's distinct word shingles that appear in the document.

1. Items are partitioned by size, in powers of two. An item's sketch is its ``k`` smallest shingle hashes, where ``k``
   is set per partition to exceed the number of shingles that a match for any of its items may be missing.
2. A document's sketch is all of its hashes up to the largest sketch hash in the partitions it is long enough to
   match. The sketch grows with the document, so long documents do not reduce recall.
3. Sketches are joined on the hash. A pair is pruned only if more of the item's sketch is missing than a match
   allows, so there are no false negatives.
4. Candidates are verified against the actual shingles.

Only built-in Spark functions are used.
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    log2,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fareloom.llm.corpus import stored, select_texts, exclude_documents
from fareloom.llm.expressions import explode_shingles, extract_words
from fareloom.operators.sizes import broadcast_if_small
from fareloom.sources.tables import create_dataframe

ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _tokenize_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words", extract_words(lower("text"), ALPHANUMERIC_PATTERN)
    ).drop("text")


def _sketch_items(
    items: DataFrame, shingle_words: int, threshold: Decimal
) -> DataFrame:
    """Compute each item's ``shingles``, the count ``needed`` for a match, its size ``partition`` and its ``sketch``."""
    tokenized = _tokenize_words(
        items.select(xxhash64("item_id", "text").alias("item"), "item_id", "text")
    )
    with_width = tokenized.withColumn("width", least(size("words"), lit(shingle_words)))
    shingles_by_item = explode_shingles(with_width, shingle_words).groupBy(
        "item", "item_id", "width"
    )
    num_shingles = size("shingles")
    sketch_length = (floor(F.pow(2, "partition") * (1 - threshold)) + 2).cast("int")
    sorted_hashes = sort_array(transform("shingles", lambda shingle: xxhash64(shingle)))
    return (
        shingles_by_item.agg(collect_set("shingle").alias("shingles"))
        .withColumns(
            {
                "size": num_shingles,
                "needed": ceil(num_shingles * threshold),
                "partition": ceil(log2(num_shingles)),
            }
        )
        .withColumn("sketch", F.slice(sorted_hashes, 1, sketch_length))
    )


def _shingle_documents(texts: DataFrame, partitions: list[Row]) -> DataFrame:
    """Shingle documents at each width used by the items, adding the sketch's upper hash bound as ``ceiling``."""

    def shingle_at_width(width: int) -> DataFrame:
        num_shingles = size("words") - (width - 1)
        ceilings = [
            when(num_shingles >= part.needed, part.ceiling)
            for part in partitions
            if part.width == width
        ]
        with_ceiling = _tokenize_words(texts).select(
            "*", explode(array(array_max(array(*ceilings)))).alias("ceiling")
        )
        return explode_shingles(with_ceiling, width)

    return reduce(
        lambda acc, df: acc.union(df),
        map(shingle_at_width, sorted({part.width for part in partitions})),
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, partitions: list[Row]
) -> DataFrame:
    min_hits = size("sketch") - (col("size") - col("needed"))
    sketch_index = items.select(
        "item", min_hits.alias("least_hits"), posexplode("sketch").alias("rank", "hash")
    )
    doc_hashes = _shingle_documents(texts, partitions).select(
        "doc_id", "ceiling", xxhash64("shingle").alias("hash")
    )
    hits = doc_hashes.where("hash <= ceiling").join(
        broadcast_if_small(stored(sketch_index, "sketches")), "hash"
    )
    hit_counts = hits.groupBy("doc_id", "item", "least_hits").agg(
        count_distinct("rank").alias("hits")
    )
    return hit_counts.where("hits >= least_hits").select("doc_id", "item")


def _matches(
    texts: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    items = stored(
        _sketch_items(items, shingle_words, Decimal(str(threshold))), "items"
    )
    bounds = F.min("needed").alias("needed"), F.max(array_max("sketch")).alias(
        "ceiling"
    )
    partitions = items.groupBy("width", "partition").agg(*bounds).collect()
    if not partitions:
        item_id_type = items.schema["item_id"].dataType.simpleString()
        return create_dataframe(
            texts.sparkSession,
            [],
            f"doc_id long, item_id {item_id_type}, containment double",
        )

    candidates = stored(_find_candidate_pairs(texts, items, partitions), "candidates")
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    item_shingles = stored(
        items.select(
            "item", "item_id", "size", "needed", explode("shingles").alias("shingle")
        ),
        "wanted",
    )
    return (
        _shingle_documents(candidate_texts, partitions)
        .join(broadcast_if_small(item_shingles), "shingle")
        .groupBy("doc_id", "item", "item_id", "size", "needed")
        .agg(count_distinct("shingle").alias("shared"))
        .where("shared >= needed")
        .join(candidates, ["doc_id", "item"], "left_semi")
        .select("doc_id", "item_id", (col("shared") / col("size")).alias("containment"))
    )


def find_contamination_matches(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the exact ``containment`` for all pairs at or above the threshold.

    ``items`` must have ``item_id`` and ``text`` columns. Case and punctuation are ignored. An item shorter than a
    shingle must appear in full, and an item with no words never matches. Duplicate item rows count once; distinct
    texts with the same or a null id are each searched for. The `corpus` rules apply to ``docs``.
    """
    return _matches(select_texts(docs), items, shingle_words, threshold)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Summarize `find_contamination_matches` per document: ``contaminated``, ``matches`` and max ``containment`` or 0."""
    texts = select_texts(docs)
    matches_by_doc = _matches(texts, items, shingle_words, threshold).groupBy("doc_id")
    match_lists = matches_by_doc.agg(
        sort_array(collect_list(struct("item_id", "containment"))).alias("matches")
    )
    return texts.join(match_lists, "doc_id", "left").select(
        "doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents with no match in `find_contamination_matches`, preserving all columns."""
    return exclude_documents(
        docs, find_contamination_matches(docs, items, shingle_words, threshold)
    )
