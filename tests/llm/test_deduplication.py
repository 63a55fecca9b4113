"""Test the four deduplication operators against brute-force reference implementations."""

import hashlib
import re
from functools import partial
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import xxhash

from fareloom.llm import (
    buckets,
    components,
    corpus,
    fuzzy_lines,
    paragraph_dedup,
    queries,
    simhash_dedup,
    suffix_dedup,
)
from fareloom.llm.edit_distance import are_similar, possibly_similar, share_enough_grams
from fareloom.llm.folding import normalize_words
from fareloom.llm.pigeonhole import ALL_BITS_MASK
from tests.llm.prose import (
    Writer,
    collect_by_id,
    create_documents_df,
    cluster_brute_force,
    levenshtein,
)


def write_docs_folder(docs_df, tmp_path) -> str:
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def make_clustered_fingerprints(seed: int, count: int, max_bit_flips: int) -> list[int]:
    """Return distinct fingerprints, most within a small Hamming distance of a common center."""
    rng = np.random.default_rng(seed)
    center, *outliers = rng.integers(-(2**63), 2**63, 30)
    flip_masks = [
        np.bitwise_or.reduce(1 << rng.choice(64, max_bit_flips)) for _ in range(count)
    ]
    return np.unique([*outliers, *(center ^ mask for mask in flip_masks)]).tolist()


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_simhash_groups_match_brute_force(spark, tmp_path):
    writer = Writer(1)
    edit_chain = [writer.words(400)]
    for _ in range(25):
        edit_chain.append(writer.edited(edit_chain[-1]))
    edge_cases = [
        None,
        "",
        " \t",
        "one",
        "One  two",
        "one two",
        "ÉCOLE a\x0bb",
        "école a b",
        "a b c d",
        "x y z x y z x y",
    ]
    texts = [
        *edge_cases,
        *edit_chain,
        edit_chain[3].upper(),
        *(writer.document() for _ in range(20)),
    ]
    fingerprints = list(map(simhash, texts))
    groups = cluster_brute_force(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 3
    )
    assert any(
        (fingerprints[n] ^ fingerprints[group]).bit_count() > 3
        for n, group in enumerate(groups)
    )
    result_df = queries.simhash_groups(
        spark, write_docs_folder(create_documents_df(spark, texts), tmp_path)
    )
    assert sorted(result_df.collect()) == [
        (n, f"{fingerprints[n]:016x}", group) for n, group in enumerate(groups)
    ]


def test_sharding_skewed_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(2, 250, 3)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "id long, fingerprint long"
    )
    assert (
        simhash_dedup.build_shard_trees(fingerprints_df, 3, 8)
        .where("shards > 5")
        .count()
        > 0
    )
    components_df = components.connected_components(
        simhash_dedup.find_near_duplicate_edges(fingerprints_df, 3, shard_size=8)
    )
    groups = cluster_brute_force(
        fingerprints,
        lambda left, right: ((left ^ right) & ALL_BITS_MASK).bit_count() <= 3,
    )
    assert sorted(components_df.collect()) == [
        (n, group) for n, group in enumerate(groups) if n != group
    ]


def test_fuzzy_line_duplicates_match_brute_force(spark):
    writer = Writer(3)
    originals = [writer.words(22) for _ in range(12)]
    typos = [
        line[:position] + "q" + line[position + 1 :]
        for line in originals
        for position in (9, 70)
    ]
    reordered = [" ".join(line.split()[11:] + line.split()[:11]) for line in originals]
    lines = [
        *originals,
        *typos,
        *reordered,
        originals[0].upper() + "!",
        "ok",
        "OK.",
        "no",
        "",
        "---",
        "",
        "---",
    ]
    writer.shuffle(lines)
    docs_df = create_documents_df(
        spark,
        ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)],
    )
    line_rows = sorted(
        fuzzy_lines.compute_line_fingerprints(corpus.select_texts(docs_df)).collect()
    )
    assert len(line_rows) == len(lines) - 4

    def is_within_hamming_radius(left, right) -> bool:
        return ((left.fingerprint ^ right.fingerprint) & ALL_BITS_MASK).bit_count() <= 6

    def is_within_edit_distance(*pair) -> bool:
        left, right = (
            "".join(normalize_words(lines[4 * row.doc_id + row.line_no]))
            for row in pair
        )
        return 5 * levenshtein(left, right) <= max(len(left), len(right))

    groups = cluster_brute_force(line_rows, is_within_edit_distance)
    assert groups != cluster_brute_force(line_rows, is_within_hamming_radius)
    expected = [
        (*line_rows[n][:2], *line_rows[group][:2])
        for n, group in enumerate(groups)
        if n != group
    ]
    assert (
        expected
        and sorted(fuzzy_lines.find_duplicate_lines(docs_df).collect()) == expected
    )


def test_edited_lines_are_grouped_by_edit_similarity_alone(spark):
    writer = Writer(8)
    # Synthetic lines and edits on both sides of the similarity threshold and of the lengths where n-gram width increases.
    lines = ["abcde", "abxde", "abcd", "fghijklmnopqr", "fghijklmnopqrstu"]
    for num_words in (3, 5, 8, 10, 12, 20, 28, 32):
        original = writer.words(num_words)
        lines += [
            original,
            *(
                writer.edited(original, -(-num_words // words_per_edit))
                for words_per_edit in (12, 7, 5, 2)
            ),
        ]
    normalized_lines = ["".join(normalize_words(line)) for line in lines]
    groups = cluster_brute_force(
        normalized_lines, lambda *pair: 5 * levenshtein(*pair) <= max(map(len, pair))
    )
    duplicates_df = fuzzy_lines.find_duplicate_lines(
        create_documents_df(spark, lines)
    ).select("doc_id", "kept_doc_id")
    assert sorted(duplicates_df.collect()) == [
        (n, group) for n, group in enumerate(groups) if n != group
    ]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9])
def test_vectorized_edit_similarity_matches_scalar(monkeypatch, similarity):
    monkeypatch.setattr("fareloom.llm.edit_distance.LEAST_BULK_PAIRS", 1)
    writer, lines = Writer(12), []
    for num_words in (2, 11, 23, 50, 120):
        original = writer.words(num_words)
        edited = (
            writer.edited(original, writer.randint(0, num_words // 4))
            for _ in range(25)
        )
        lines += [
            line[writer.randint(0, num_words) :] + "z" * writer.randint(0, num_words)
            for line in edited
        ]
    pairs = list(combinations(range(len(lines)), 2))
    expected = [[a, b] for a, b in pairs if are_similar(lines[a], lines[b], similarity)]
    assert (
        expected
        and sorted(map(sorted, possibly_similar(lines, pairs, similarity))) == expected
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9, 1.0])
def test_ngram_count_filter_has_no_false_negatives(similarity):
    writer = Writer(13)
    # Synthetic lines. Evenly spaced edits are the worst case because they change the most n-grams.
    lines = [
        "a",
        "a",
        "ab",
        "abcde",
        "abxde",
        "a" * 40,
        "a" * 50,
        "ab" * 25,
        "ñé字" * 9,
        "ñé字" * 10,
    ]
    for original in (writer.words(num_words) for num_words in (3, 10, 40)):
        lines += [original, original[len(original) // 5 :]]
        lines += [
            re.sub(f"(.{{{gap}}}).", edit, original)
            for gap in (1, 4, 9)
            for edit in (r"\1#", r"\1", r"\g<0>#")
        ]
    is_similar = np.array(
        [[are_similar(left, right, similarity) for right in lines] for left in lines]
    )
    for left_slice, right_slice in (
        (slice(None), slice(None)),
        (slice(0, 15), slice(15, None)),
    ):
        assert share_enough_grams(lines, left_slice, right_slice, similarity)[
            is_similar[left_slice, right_slice]
        ].all()


def test_shards_of_mostly_unrelated_lines_yield_all_edges_with_few_comparisons():
    writer = Writer(14)
    comparisons = []
    batch_sizes = []
    lines = [writer.words(25) for _ in range(150)]
    members = [
        {"text": line, "group": n}
        for n, line in enumerate(lines + [writer.edited(line) for line in lines])
    ]
    writer.shuffle(members)
    shards = [members[start::3] for start in range(3)]

    def spy_are_similar(left, right):
        comparisons.append(left)
        return are_similar(left, right, 0.8)

    def spy_possibly_similar(texts, pairs, proven):
        batch_sizes.append(len(pairs))
        return possibly_similar(texts, pairs, 0.8, proven)

    shard_pairs = [*((shard, None) for shard in shards), *combinations(shards, 2)]
    for prefilter, max_pairs in (
        (None, 45_000),
        (partial(share_enough_grams, similarity=0.8), 450),
    ):
        batch_sizes.clear()
        verifier = buckets.Verifier(
            lambda member: member["text"],
            spy_are_similar,
            spy_possibly_similar,
            prefilter,
        )
        assert sorted(buckets._find_shard_edges(shard_pairs, verifier)) == [
            (n, n + 150) for n in range(150)
        ]
        assert len(batch_sizes) <= 1 and sum(batch_sizes) <= max_pairs
    assert len(comparisons) < 400


def test_large_clusters_of_edited_lines_are_grouped_across_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr("fareloom.llm.gram_bands.ENTRIES_PER_PASS", 20_000)
    writer = Writer(9)
    originals = [writer.words(num_words) for num_words in (40, 100, 400)]
    lines = [
        *originals,
        *(
            writer.edited(line, line.count(" ") // 10)
            for _ in range(200)
            for line in originals
        ),
    ]
    duplicates_df = fuzzy_lines.find_duplicate_lines(
        create_documents_df(spark, lines)
    ).select("doc_id", "kept_doc_id")
    assert sorted(duplicates_df.collect()) == [(n, n % 3) for n in range(3, len(lines))]


@pytest.mark.parametrize(("words", "recall"), [(22, 0.6), (60, 0.9)])
def test_fingerprint_recall_for_single_typo_meets_theoretical_rate(
    spark, words, recall
):
    """A typo changes 4 of about 110 or 300 n-grams, so a binomial model puts 68% or 95% of pairs within six bits."""
    lines = [Writer(seed).words(words) for seed in range(500)]
    docs_df = create_documents_df(
        spark, [f"{line}\n{line[:40]}q{line[41:]}" for line in lines]
    )
    fingerprints = [
        row.fingerprint
        for row in sorted(
            fuzzy_lines.compute_line_fingerprints(
                corpus.select_texts(docs_df)
            ).collect()
        )
    ]
    distances = np.bitwise_count(
        np.bitwise_xor(fingerprints[::2], fingerprints[1::2]).view(np.uint64)
    )
    assert (distances <= 6).mean() >= recall


def test_very_long_lines_have_close_fingerprints_only_when_similar(spark):
    lines = ["".join(Writer(seed).choices("abcdefgh", k=60_000)) for seed in range(2)]
    docs_df = create_documents_df(
        spark, [*lines, "zz" + lines[0][:30_000] + lines[0][30_010:]]
    )
    original, unrelated, edited = (
        row.fingerprint
        for row in sorted(fuzzy_lines.compute_line_fingerprints(docs_df).collect())
    )
    assert (
        ((original ^ edited) & ALL_BITS_MASK).bit_count()
        <= 6
        < ((original ^ unrelated) & ALL_BITS_MASK).bit_count()
    )


@pytest.mark.parametrize("capacity", [20, 10_000])
def test_close_fingerprints_share_a_candidate_set(spark, capacity):
    fingerprints = make_clustered_fingerprints(4, 150, 4)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "id long, fingerprint long"
    )
    buckets_by_id = {n: set() for n in range(len(fingerprints))}
    for bucket, line_id in fuzzy_lines.find_candidate_sets(
        fingerprints_df, 6, capacity
    ).collect():
        buckets_by_id[line_id].add(bucket)
    close_pairs = [
        (a, b)
        for a in buckets_by_id
        for b in range(a)
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS_MASK).bit_count() <= 6
    ]
    assert close_pairs and all(
        buckets_by_id[a] & buckets_by_id[b] for a, b in close_pairs
    )
    assert sum(not bucket_ids for bucket_ids in buckets_by_id.values()) >= 25


def test_line_dedup_rewrites_texts_and_preserves_blank_lines(spark):
    docs_df = create_documents_df(
        spark, ["Menu\n\nfirst story\nmenu", "MENU!\n\nsecond tale\n}\n}"]
    )
    result = collect_by_id(fuzzy_lines.deduplicate(docs_df))
    assert [result[n].text for n in (0, 1)] == [
        "Menu\n\nfirst story",
        "\nsecond tale\n}\n}",
    ]


def test_tune_bands_meets_target_recall():
    bands, rows = paragraph_dedup.tune_bands(0.8, 0.999, 96)
    assert (
        bands * rows <= 96
        and 1 - (1 - 0.8**rows) ** bands >= 0.999
        and 1 - (1 - 0.3**rows) ** bands < 0.05
    )
    with pytest.raises(ValueError):
        paragraph_dedup.tune_bands(0.1, 0.999, 8)


def test_paragraph_groups_match_exact_jaccard(spark):
    writer = Writer(5)
    lines = ["too short to count"] * 2
    for num_edits in (0, 1, 1, 2, 2, 5):
        lines.append(writer.words(80))
        for _ in range(6):
            lines.append(writer.edited(lines[-1], num_edits))
    writer.shuffle(lines)
    shingles = [
        set(zip(*(line.split()[offset:] for offset in range(5)))) for line in lines
    ]
    groups = cluster_brute_force(
        shingles,
        lambda left, right: left and 5 * len(left & right) >= 4 * len(left | right),
    )
    docs_df = create_documents_df(
        spark,
        ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)],
    )
    duplicates_df = paragraph_dedup.find_duplicate_paragraphs(docs_df).select(
        "doc_id", "line_no", "kept_doc_id", "kept_line_no"
    )
    expected = [
        (*divmod(n, 4), *divmod(group, 4))
        for n, group in enumerate(groups)
        if n != group
    ]
    assert sorted(duplicates_df.collect()) == expected


def test_duplicate_passages_in_unrelated_paragraphs_are_removed_from_later_documents(
    spark,
):
    writer = Writer(6)
    passages = [writer.words(size) for size in (50, 50, 50, 51, 80, 200)]
    texts = [
        f"{writer.words(150)} x{n} {passage} y{n} {writer.words(150)}"
        for passage in passages
        for n in range(3)
    ]
    result = collect_by_id(
        paragraph_dedup.deduplicate(create_documents_df(spark, texts))
    )
    for n, text in enumerate(texts):
        removed = [text[start:end] for start, end in result[n].spans]
        assert len(removed) == (n % 3 > 0) and all(
            part in passages[n // 3] for part in removed
        )
        assert all(
            len(part.split()) >= max(len(passages[n // 3].split()) - 34, 33)
            for part in removed
        )
        assert result[n].text == text.replace("".join(removed), "") and result[
            n
        ].n_chars == len(text)


def test_removed_span_covers_longest_match_with_any_earlier_document(spark):
    writer = Writer(10)
    texts, expected = [], []
    for size in (50, 51, 67, 80, 200):
        passage = writer.words(size)
        extended = f"one{size} two {passage} three four{size}"
        for n, part in enumerate([passage, extended, extended]):
            texts.append(f"{writer.words(150)} x{n} {part} y{n} {writer.words(150)}")
        texts.append(extended)
        expected += [[], [passage], [extended], [extended]]
    result = collect_by_id(
        paragraph_dedup.deduplicate(create_documents_df(spark, texts))
    )
    assert [
        [text[start:end] for start, end in result[n].spans]
        for n, text in enumerate(texts)
    ] == expected


def get_expected_removed_bytes(texts: list[str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                retained,
            )
        )
    return results


def make_repetitive_texts() -> list[str | None]:
    writer = Writer(7)
    passage = writer.words(40)
    footer = writer.words(11)
    full_window = "".join(writer.choices(ascii_lowercase, k=100))
    texts = [
        None,
        "",
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 200,
        "xyz é" * 90,
        full_window,
        full_window[:99],
        f"1{full_window}2",
    ]
    texts += [writer.words(size) * 4 for size in (3, 6, 9, 12, 30)]
    texts += [
        f"{writer.words(n)} {passage[n:]} {writer.words(30)} {footer} {writer.words(n)}"
        for n in range(30)
    ]
    texts += ["".join(writer.choices("ab", [30, 1], k=600)) for _ in range(5)]
    long_text = writer.words(45_000)
    return [
        *texts,
        texts[20],
        f"{long_text} {long_text[262_000:262_400]}",
        long_text[250_000:270_000],
    ]


@pytest.mark.parametrize("window, bucket_windows", [(100, 150), (13, 2**16), (2, 40)])
def test_repeated_windows_match_brute_force_across_window_and_bucket_sizes(
    spark, window, bucket_windows
):
    texts = make_repetitive_texts()[:-2]
    result_df = suffix_dedup.deduplicate(
        create_documents_df(spark, texts), window, bucket_windows
    )
    assert sorted(result_df.collect()) == get_expected_removed_bytes(texts, window)


def test_repeated_window_digests_match_brute_force(spark, tmp_path):
    texts = make_repetitive_texts()
    result_df = queries.repeated_window_dedup(
        spark, write_docs_folder(create_documents_df(spark, texts), tmp_path)
    )
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            size,
            num_removed,
            len(spans),
            hashlib.sha256(retained).hexdigest(),
            spans,
        )
        for doc_id, size, num_removed, spans, retained in get_expected_removed_bytes(
            texts, 100
        )
    ]
