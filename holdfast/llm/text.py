"""Word tokenization and vectorized text hashing.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
Tasks process texts as UTF-8 bytes and treat null text as empty.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    translate,
    unhex,
)

from holdfast.llm.arrays import (
    batch_slices,
    hash64,
    offsets,
    concat_ranges,
    segment_sums,
)

# Word separators, listed individually: Spark matches this character class many times faster than one with several ranges.
SEPARATOR_CHARS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{SEPARATOR_CHARS}]+"
# Lowercases A to Z and maps every non-word byte to a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Target batch size within a task, and the fixed overhead added to each text's length when batching.
_BATCH_BYTES = 2**19
_TEXT_OVERHEAD_BYTES = 1024
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def digest(content: Column) -> Column:
    """Return the SHA-256 of ``content`` truncated to 16 bytes, enough to make collisions negligible in any corpus."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def extract_words(text: Column) -> Column:
    """Tokenize a text into an array of words."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def normalize_word_bytes(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace non-word bytes with spaces, preserving byte offsets."""
    return text.translate(_WORD_TRANSLATION_TABLE)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated_df = docs.withColumn("text", text)
    return (
        updated_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated_df
    )


def text_lengths(texts: Sequence[bytes]) -> np.ndarray:
    """Return the length of each text in bytes."""
    return np.fromiter(map(len, texts), np.int64, len(texts))


def iter_text_batches(texts: Sequence[bytes]) -> Iterator[slice]:
    """Yield slices of ``texts`` small enough to process within the CPU cache."""
    return batch_slices(text_lengths(texts) + _TEXT_OVERHEAD_BYTES, _BATCH_BYTES)


class TextBuffer:
    """Multiple texts concatenated into one byte array, each followed by a newline."""

    def __init__(self, texts: Sequence[bytes], padding: int = 8):
        joined = b"\n".join([*texts, b" " * padding])
        self.data = np.frombuffer(joined, np.uint8)
        self.sizes = text_lengths(texts)
        self.bounds = offsets(self.sizes + 1)
        # Overlapping view of the eight bytes starting at each position, as a little-endian uint64.
        self.octets = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all tokens, delimited by spaces and control characters."""
        boundaries = np.flatnonzero(np.diff(self.data > 32, prepend=False))
        return boundaries[::2].copy(), boundaries[1::2].copy()

    def line_ends(self) -> np.ndarray:
        """Return the position of the newline that ends each line."""
        return np.flatnonzero(self.data == 10)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` (sorted ascending) that fall in each text, including its trailing newline."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span."""
        sizes = ends - starts
        hashes = hash64(self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_idx = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_idx] - 1) // 8
        block_idx = concat_ranges(n_tail_blocks, 1)
        block_starts = np.repeat(starts[long_idx], n_tail_blocks) + 8 * block_idx
        tail_blocks = (
            self.octets[block_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_idx], n_tail_blocks) - block_starts, 8)
            ]
        )
        hashes[long_idx] += segment_sums(hash64(tail_blocks, block_idx), n_tail_blocks)
        return hashes
