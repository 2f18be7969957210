"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The rank file is read once on the driver and broadcast, so executors need neither the file nor
network access. The broadcast size depends on the vocabulary, not on the corpus.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdside.llm.corpus import with_batch_columns, valid_utf8_text
from crowdside.llm.words import counts_to_offsets

Ranks = dict[bytes, int]

_CHUNK_CHARS = 32_768

# Pre-tokenisation pattern for GPT-2 style vocabularies. Bytes are only merged within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Equivalent pattern that avoids backtracking, which overflows tiktoken's regex stack on very long
# runs of one character class. Only whitespace followed by other text still backtracks.
_POSSESSIVE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Split points that leave all matches unchanged: the start of a whitespace run, before its last
# character if other text follows, and punctuation after a letter or digit. Python treats four
# control characters as whitespace that Unicode and tiktoken do not.
_SPACE = r"[^\S\x1c-\x1f]"
_OTHER = r"[\S\x1c-\x1f]"
_SAFE_BOUNDARY = re.compile(
    rf"(?<={_OTHER}){_SPACE}|{_SPACE}(?={_OTHER})|(?<=[0-9A-Za-z一-龥])[!-/:-@\[-`{{-~、。，]"
)


def read_ranks(rank_file: str | Path) -> Ranks:
    """Read a vocabulary from a file with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(rank_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame, ranks: Ranks, chunk_chars: int = _CHUNK_CHARS
) -> DataFrame:
    """Add ``token_ids``, the token ids of each full text. No special tokens are recognised.

    Long texts are split at the first safe boundary after every ``chunk_chars`` characters, which
    does not affect the ids. Null or empty texts produce an empty array. Rows are encoded
    independently, so ``doc_id`` may be null or duplicated.
    """
    encode = _encoder(_broadcast_encoding(docs, ranks), chunk_chars)
    return with_batch_columns(
        docs, valid_utf8_text(), lambda texts: [encode(texts)], "token_ids array<int>"
    )


def decode_tokens(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``token_ids``.

    The bytes are not decoded as UTF-8, so a sequence that ends mid-character loses no data.
    ``decoded`` is null if the array is null or contains a null or unknown id.
    """
    decode = _decoder(_broadcast_encoding(docs, ranks))
    return with_batch_columns(
        docs, F.col("token_ids"), lambda id_lists: [decode(id_lists)], "decoded binary"
    )


def encode_and_decode(
    docs: DataFrame, ranks: Ranks, chunk_chars: int = _CHUNK_CHARS
) -> DataFrame:
    """Apply ``encode_texts`` then ``decode_tokens``, with one worker and vocabulary per task."""
    encoding_bc = _broadcast_encoding(docs, ranks)
    encode = _encoder(encoding_bc, chunk_chars)
    decode = _decoder(encoding_bc)

    def round_trip(texts: pa.Array) -> list:
        ids = encode(texts)
        return [ids, decode(ids)]

    return with_batch_columns(
        docs, valid_utf8_text(), round_trip, "token_ids array<int>, decoded binary"
    )


def _encoder(
    encoding_bc: Broadcast, chunk_chars: int
) -> Callable[[pa.Array], pa.Array]:
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be positive")

    def encode_text(text: str) -> np.ndarray:
        ids = map(
            encoding_bc.value.encode_to_numpy,
            _split_at_safe_boundaries(text, chunk_chars),
        )
        return np.concatenate(list(ids)).view(np.int32)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = [encode_text(text.as_py()) for text in texts]
        offsets = counts_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    return encode_batch


def _decoder(encoding_bc: Broadcast) -> Callable[[pa.Array], list[bytes | None]]:
    def decode_ids(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return encoding_bc.value.decode_bytes(ids.values.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    return lambda id_lists: list(map(decode_ids, id_lists))


def _broadcast_encoding(docs: DataFrame, ranks: Ranks) -> Broadcast:
    encoding = tiktoken.Encoding(
        "local", pat_str=_POSSESSIVE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return docs.sparkSession.sparkContext.broadcast(encoding)


def _split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
