"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fareloom.llm.arrays import concat_ranges, split_batches, lengths_to_offsets
from fareloom.llm.corpus import select_texts

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
TOKEN_DTYPE = np.dtype("<u4")
BATCH_BYTES = 2**22
MAX_CACHE_BYTES = 2**26
LATIN_LETTERS = "".join(
    chr(code) for code in chain(range(0x80), range(0xC0, 0x100)) if chr(code).isalpha()
)
PLAIN_WORD_PATTERN = re.compile(f"[ \n][{LATIN_LETTERS}]+")


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_WHITESPACE = _build_byte_mask(b" \t\n\r")
_IS_PUNCTUATION = _build_byte_mask(b".,;:!?#$%&*)")
_IS_LETTER = _build_byte_mask(bytes(byte for byte in range(128) if chr(byte).isalpha()))


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of pre-tokenizer word boundaries: whitespace after a word, or punctuation after a letter."""
    # Two-byte characters from U+00C0 on are never whitespace. Those up to U+00FF are letters, except U+00D7 and U+00F7.
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = _IS_LETTER.take(data)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter[1:] |= (
        (data[:-1] == 0xC3)
        & (data[1:] != "×".encode()[1])
        & (data[1:] != "÷".encode()[1])
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_visible[:-1] & _IS_WHITESPACE.take(data[1:]) | is_letter[
        :-1
    ] & _IS_PUNCTUATION.take(data[1:])
    return is_word_start


def _slice_to_arrow(
    arrow_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the slices of ``data`` between consecutive offsets as an Arrow large string or large binary array."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from `PLAIN_WORD_PATTERN` characters to the form the tokenizer's model receives.

    The table only applies where preprocessing works character by character. Matching words can then skip
    normalization and pre-tokenization, which account for most of the tokenizer's run time.
    """

    def preprocess(word: str) -> list[str]:
        word = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)]

    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        content.isalpha() or not content for content in added_tokens
    ):
        return {}
    table = {
        ord(whitespace): "".join(preprocess(f"{whitespace}a")).removesuffix("a")
        for whitespace in " \n"
    }
    table |= {
        ord(char): "".join(preprocess(f" {char}")).removeprefix(table[ord(" ")])
        for char in LATIN_LETTERS
    }
    for whitespace in " \n":
        if preprocess(whitespace + LATIN_LETTERS) != [
            (whitespace + LATIN_LETTERS).translate(table)
        ]:
            del table[ord(whitespace)]
    return table


class CachingEncoder:
    """A tokenizer wrapper that can cache the token ids of each distinct word in a size-bounded cache."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word, self._model = by_word, self._tokenizer.model
        self._spelling = _build_normalization_table(self._tokenizer) if by_word else {}
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _encoded(self, word: str) -> list[int]:
        if ord(word[0]) in self._spelling and PLAIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids, offsets = [], [0]
        for word in uncached_words.to_numpy(zero_copy_only=False):
            ids += self._encoded(word)
            offsets.append(len(ids))
        self._ids = pa.concat_arrays(
            [
                self._ids,
                _slice_to_arrow(
                    pa.large_binary(), np.array(ids, TOKEN_DTYPE), np.array(offsets)
                ),
            ]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return their concatenated token ids and the token count of each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_word_start = (
            _find_word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = _slice_to_arrow(
            pa.large_string(), data, word_offsets
        ).dictionary_encode()
        _, offsets, ids = self._ids_of(words.dictionary).take(words.indices).buffers()
        id_offsets = (
            np.frombuffer(offsets, np.int64)[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // TOKEN_DTYPE.itemsize
        )
        return np.frombuffer(ids, TOKEN_DTYPE, id_offsets[-1]), np.diff(id_offsets)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    starts = concat_ranges(0, piece_counts) * max_length
    offsets = np.append(
        lengths_to_offsets(token_counts)[doc_indices] + starts, len(ids)
    )
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": np.diff(offsets),
        "doc_tokens": token_counts[doc_indices],
        "ids": _slice_to_arrow(pa.large_binary(), ids, offsets).cast(pa.binary()),
    }
    return pa.record_batch(columns)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    eos_id: int = 1,
    by_word: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces only if it exceeds ``max_length``.

    Returns one row per piece with ``doc_id``, its ``start`` and ``length`` in tokens, the document's total
    ``doc_tokens``, and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text is encoded as just
    ``eos_id``. The `corpus` input rules apply.

    ``tokenizer_file`` is a `tokenizers` JSON file that only needs to exist on the driver. ``by_word`` is several
    times faster and produces the same ids as long as tokens never cross word boundaries, as in the BERT, CLIP and
    GPT-2 families. Disable it for other tokenizers.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text", BATCH_BYTES):
            encoder = encoder or CachingEncoder(tokenizer_broadcast.value, by_word)
            ids, token_counts = encoder.encode(
                batch["text"].cast(pa.binary()).to_pylist()
            )
            yield _build_piece_batch(
                batch["doc_id"],
                np.insert(ids, np.cumsum(token_counts), eos_id),
                token_counts + 1,
                max_length,
            )

    return select_texts(docs).mapInArrow(encode_batches, PIECE_SCHEMA)
