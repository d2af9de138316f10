"""Byte-level BPE encoding and decoding, applied row by row without a shuffle."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from footfall.llm.newer_characters import mask_newer_characters
from footfall.llm.tasks import as_bytes, map_texts, ship_library
from footfall.llm.transducer import Transducer, IncrementalUtf8Decoder

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern. Splits text into separately encoded pieces: contractions, then runs of
# letters, digits or other symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 340_000
_MAX_CACHED_PIECE_LENGTH = 32
_DECODE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by a vocabulary (base64 token and rank per line) and a split pattern.

    Its methods return column expressions, so other columns and duplicate rows are preserved. Null
    and empty strings produce no tokens. Special tokens are not supported and are encoded as plain
    text. Letter and digit classes follow Unicode 16.
    """

    ranks: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a rank file, defaulting to `DEFAULT_RANKS_FILE` in `$TOKENIZER_DIR`."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        return cls(Path(path).read_bytes(), pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an `array<int>` of token IDs."""

        def encode_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(map(codec_of(self).encode, as_bytes(texts))), pa.list_(pa.int32())
            )

        return map_texts(text, encode_batch, "array<int>")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs. Null becomes an empty string; unknown IDs and bad UTF-8 give U+FFFD."""
        ship_library(SparkSession.active())

        @arrow_udf("string")
        def decode_batch(batch: pa.Array) -> pa.Array:
            decode = codec_of(self).decode
            return pa.array(
                [decode(ids.values if ids.is_valid else []) for ids in batch], "string"
            )

        return decode_batch(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, to verify lossless tokenization before training.

        Returns a struct of `packed_ids` (little-endian 32-bit integers) and the `decoded` text.
        """

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            codec = codec_of(self)
            encoded = list(map(codec.encode, as_bytes(texts)))
            packed = pa.array(
                [ids.astype("<u4").tobytes() for ids in encoded], "binary"
            )
            decoded = pa.array(list(map(codec.decode, encoded)), "string")
            return pa.StructArray.from_arrays(
                [packed, decoded], ["packed_ids", "decoded"]
            )

        return map_texts(text, round_trip_batch, "packed_ids binary, decoded string")


class _PieceTokenCache(dict[str, bytes]):
    """A cache of packed token IDs by piece. Stores only short pieces and is cleared when full."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._transducer = Transducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        # In the rank format, a piece in the vocabulary is one token even if no merge produces it.
        tokens = (
            [self._ranks[data]]
            if data in self._ranks
            else self._transducer.encode(data)
        )
        packed = array("i", tokens).tobytes()
        if len(data) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


class Codec:
    """A tokenizer compiled for use within one process."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        fields = tokenizer.ranks.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        by_id = {token_id: token_bytes for token_bytes, token_id in ranks.items()}
        self._unknown = max(by_id) + 1
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._spellings = pa.array(
            [by_id.get(n, replacement) for n in range(self._unknown + 1)]
        )
        self._pieces = _PieceTokenCache(ranks)
        self._pattern = regex.compile(tokenizer.pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups")

    def encode(self, utf8: bytes) -> np.ndarray:
        """Encode UTF-8 text as token IDs."""
        pieces = self._split(utf8.decode(errors="replace"))
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int32)

    def _split(self, text: str) -> list[str]:
        masked_text = mask_newer_characters(text)
        if masked_text == text:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token IDs to text."""
        offsets = range(0, len(ids), _DECODE_BATCH_SIZE)
        return "".join(
            self.decode_stream(ids[i : i + _DECODE_BATCH_SIZE] for i in offsets)
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode chunks of token IDs incrementally, buffering characters that span chunks."""
        decoder = IncrementalUtf8Decoder()
        for chunk in map(np.asarray, chunks):
            ids = np.where((chunk >= 0) & (chunk < self._unknown), chunk, self._unknown)
            token_bytes = self._spellings.take(ids.astype(np.int32))
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(ids)], token_bytes), b""
            )
            yield decoder.feed(joined[0].as_py())
        yield decoder.finish()


@lru_cache(maxsize=1)
def codec_of(tokenizer: Tokenizer) -> Codec:
    """Return the codec, cached per process so that transducer states are reused across tasks."""
    return Codec(tokenizer)
