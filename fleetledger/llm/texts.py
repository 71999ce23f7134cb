"""Helpers for applying vectorised functions to a text column in batches of a few megabytes."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from fleetledger.llm.arrays import slices_by_weight, unpack_binary_column

BATCH_BYTES = 2 << 20


def sanitise_text(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of about ``batch_bytes`` without splitting any individual text."""
    for batch_slice in slices_by_weight(
        pc.binary_length(texts).to_numpy(), batch_bytes
    ):
        yield texts[batch_slice]


def map_texts(
    text: Column,
    return_type: pa.DataType,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
) -> Column:
    """Apply ``func`` as an Arrow UDF that produces one ``return_type`` value per text.

    ``func`` is called once per task with an iterator over batches of sanitised text.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            batch for texts in batches for batch in iter_text_batches(texts)
        )

    return arrow_udf(process_batches, from_arrow_type(return_type))(sanitise_text(text))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all code points and the number of code points in each text."""
    concatenated = str(unpack_binary_column(texts)[0].data, "utf-8")
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables with ``numpy.strings``."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@dataclass(frozen=True)
class TokenisedTexts:
    """Whitespace-tokenised texts, dictionary-encoded so that each distinct token only needs processing once."""

    vocabulary: pa.Array
    entries: np.ndarray
    text_of: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenisedTexts:
        """Tokenise ``texts``, recording the vocabulary index and source text index of each token in order."""
        token_lists = pc.utf8_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.not_equal(tokens, "")
        encoded = tokens.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            text_indices.to_numpy(),
        )
