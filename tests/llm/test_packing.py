"""Test tokenization, cutting-stock planning, sequence packing and the end-to-end pipeline."""

import os
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from fareloom.llm import cutting_stock, packing, queries, tokenizing
from tests.llm.prose import Writer, create_documents_df

EDGE_CASE_FRAGMENTS = [
    *"aZéΣß×5.,!?#'  \n\t\r \u0085́　日😀",
    "'s",
    "<|endoftext|>",
    "word",
    " Über",
    " ÿ",
]


@cache
def encoders(
    name: str,
) -> tuple[Tokenizer, tokenizing.CachingEncoder, tokenizing.CachingEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        tokenizing.CachingEncoder(tokenizer_json, True),
        tokenizing.CachingEncoder(tokenizer_json, False),
    )


def get_token_ids(text: str | None) -> list[int]:
    return [
        *encoders(queries.TOKENIZER_FILE)[0]
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    tokenizer, *caching_encoders = encoders(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in caching_encoders:
        ids, counts = encoder.encode([text.encode() for text in texts])
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    demand = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert cutting_stock.plan_bins(demand, 100) == {
        (23, 26, 51): 600,
        (23, 23, 27, 27): 300,
    }


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 50) | st.integers(1, 10**11), max_size=25
    )
)
def test_bin_plan_satisfies_demand_exactly(demand):
    packed_counts = Counter()
    plan = cutting_stock.plan_bins(demand, 40)
    for pattern, num_bins in plan.items():
        assert sum(pattern) <= 40 and num_bins > 0
        for size in pattern:
            packed_counts[size] += num_bins
    assert packed_counts == Counter(demand)
    if demand:
        assert plan.total() <= sum(
            pattern_count
            for _, pattern_count in cutting_stock.solve_relaxation(demand, 40)
        ) + len(demand)


def test_ranks_are_contiguous_across_partitions_of_a_skewed_size(spark):
    chunks_df = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS start", "IF(id % 3 = 0, id % 2, 7) AS size"
    )
    ranks = sorted(
        packing.rank_within_size(chunks_df, 16).select("size", "rank").collect()
    )
    assert ranks == [
        (size, rank)
        for size, count in ((0, 150), (1, 150), (7, 600))
        for rank in range(count)
    ]


def test_sequence_packing_round_trips_every_document(spark):
    writer = Writer(1)
    texts = [
        None,
        "",
        "a " * 2047,
        "a " * 2048,
        *(writer.words(int(writer.lognormvariate(5, 1))) for _ in range(300)),
    ]
    packed_df = packing.pack_sequences(
        queries.tokenize_with_checksums(create_documents_df(spark, texts))
    )
    for chunk in packed_df.collect():
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids) and (
            chunk.doc_tokens > 2048 or chunk.start == 0
        )
    sequences = sorted(packing.assemble_sequences(packed_df).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    unpacked_tokens = []
    for sequence in sequences:
        ids, end_offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == end_offset
            end_offset += chunk.length
            unpacked_tokens += [
                (chunk.doc_id, chunk.start + n, token)
                for n, token in enumerate(ids[chunk.offset : end_offset])
            ]
        assert len(ids) == 2048 and ids[end_offset:] == [0] * (2048 - end_offset)
    assert sorted(unpacked_tokens) == [
        (n, *token)
        for n, text in enumerate(texts)
        for token in enumerate(get_token_ids(text))
    ]
    assert len(sequences) <= len(unpacked_tokens) / 2048 + 2
