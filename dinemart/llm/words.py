"""Tokenize texts into flat word arrays so that tasks can process batches with vectorized NumPy calls."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from dinemart.functions.columns import ColumnOrName

# Per-word arrays use many times more memory than the source text, so tasks process text in chunks of this size.
CHUNK_BYTES = 2 << 20


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about `chunk_bytes` bytes that cover `texts` without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `chunk_bytes` bytes of `column`."""
    for batch in batches:
        for chunk in chunk_slices(batch[column], chunk_bytes):
            yield batch[chunk]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by slicing `values` between consecutive `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_by_byte_rule(
    texts: pa.Array, rule: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each text losslessly. `rule` receives the bytes before and after every candidate boundary."""
    data, text_offsets = get_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = rule(data[:-1], data[1:])
    is_boundary[text_offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(data)
    )
    return to_list_array(parts, np.searchsorted(part_offsets, text_offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def hash_together(hash_arrays: Iterable[np.ndarray], seed: int = 1) -> np.ndarray:
    """Combine arrays of 64-bit hashes element-wise. The result depends on the order of the arrays."""
    combined = np.uint64(seed)
    for hashes in hash_arrays:
        combined = (combined ^ hashes) * np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(32)
    return combined


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is faster than `np.unique`'s hash table."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


@dataclass(frozen=True)
class TokenizedTexts:
    """A dictionary-encoded batch of texts. The words of text `i` are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace (space, and tab through carriage return)."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Build from pre-tokenized texts, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def bare(self) -> TokenizedTexts:
        """Lowercase the words and strip non-alphanumeric characters, dropping words that become empty."""
        encoded = normalise_words(self.vocabulary).dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )._without_empty()

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def totals(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `vocab_values`, which has one value per `vocabulary` entry, over the words of each text."""
        totals = np.zeros(len(self.counts))
        has_words = self.counts > 0
        word_values = np.asarray(vocab_values, np.float64)[self.codes]
        totals[has_words] = np.add.reduceat(word_values, self.bounds[:-1][has_words])
        return totals

    def _without_empty(self) -> TokenizedTexts:
        empty_code = pc.index(self.vocabulary, "").as_py()
        if empty_code < 0:
            return self
        empty_indices = np.flatnonzero(self.codes == empty_code)
        return TokenizedTexts(
            self.vocabulary,
            np.delete(self.codes, empty_indices),
            self.bounds - np.searchsorted(empty_indices, self.bounds),
        )


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and keep only letters, combining marks and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")
