"""Vectorised word tokenization that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendcast.llm.arrays import from_binary_array, segment_sums, to_binary_array

_NON_ASCII_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7F]+"
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts, dictionary-encoded as ``codes`` that index into ``distinct``."""

    codes: np.ndarray
    distinct: pa.Array
    counts: np.ndarray


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), segment_sums(
        is_non_empty, word_lists.value_lengths().to_numpy()
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, preserving case and punctuation."""
    words, counts = split_on_whitespace(texts)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, counts)


def tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of Unicode letters and digits, dropping punctuation."""
    text_bytes, lengths = from_binary_array(texts, "u1")
    cleaned_bytes = np.frombuffer(
        text_bytes.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE), np.uint8
    )
    texts = pc.replace_substring_regex(
        to_binary_array(cleaned_bytes, lengths).view(pa.string()),
        _NON_ASCII_PUNCTUATION,
        " ",
    )
    return tokenize_whitespace(pc.utf8_lower(texts))
