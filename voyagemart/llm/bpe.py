"""Byte-level BPE encoding and decoding using a token rank file."""

import base64
from array import array
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagemart.llm.columns import (
    PassthroughColumns,
    pack_passthrough_columns,
    quoted,
    sanitize_text,
    unpack_passthrough_columns,
)
from voyagemart.llm.rank_queue import BpeMerger
from voyagemart.runtime.files import HadoopFileSystem

# Pre-tokenization pattern used by GPT-2 and derived vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned after Unicode 16.0. The regex module recognises them, but tiktoken does not.
_NEWER_UNICODE_CODE_POINTS = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_UNICODE_PATTERN = regex.compile(
    regex.sub(
        r"(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        f"[{_NEWER_UNICODE_CODE_POINTS}]",
    )
)
_UNICODE_NONCHARACTER = "\uffff"

# Approximate size, in bytes, of each block of texts encoded together.
_BLOCK_LENGTH = 10 << 20


class Tokenizer:
    """Byte-level BPE tokenizer defined by token ranks, which double as token IDs, and a pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._merger = BpeMerger(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs. Texts must be non-null."""
        return pa.concat_arrays(
            [
                self._encode_block(block)
                for block in split_into_blocks(texts, pc.binary_length(texts))
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if the list is null or has a null or unknown ID."""
        vocab_ids = pa.array(self.ranks.values(), id_lists.type.value_type)
        tokens = pa.array(self.ranks.keys(), pa.binary()).take(
            pc.index_in(id_lists.flatten(), vocab_ids)
        )
        offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_numpy()], dtype=np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        """Encode a block of texts, splitting each distinct chunk and merging each distinct pre-token only once."""
        chunks, text_offsets = _split_into_chunks(
            texts, self._pattern.pattern == SPLIT_PATTERN
        )
        dict_encoded = chunks.dictionary_encode()
        has_newer_unicode = pc.match_substring_regex(
            dict_encoded.dictionary, _NEWER_UNICODE_PATTERN.pattern
        )
        pre_token_to_index = defaultdict(count().__next__)
        pre_token_indices = array("i")
        chunk_offsets = array("i", [0])
        for chunk, needs_masking in zip(
            np.asarray(dict_encoded.dictionary), np.asarray(has_newer_unicode).tolist()
        ):
            pre_tokens = (
                self._split_masked(chunk)
                if needs_masking
                else self._pattern.findall(chunk)
            )
            pre_token_indices.extend(map(pre_token_to_index.__getitem__, pre_tokens))
            chunk_offsets.append(len(pre_token_indices))
        ids_by_chunk = _joined(
            self._encode_pre_tokens(
                [pre_token.encode() for pre_token in pre_token_to_index]
            ),
            pre_token_indices,
            chunk_offsets,
        )
        return _joined(ids_by_chunk, dict_encoded.indices, text_offsets)

    def _split_masked(self, chunk: str) -> list[str]:
        """Split a chunk into pre-tokens, treating letters and digits added after Unicode 16.0 as unassigned."""
        masked = _NEWER_UNICODE_PATTERN.sub(_UNICODE_NONCHARACTER, chunk)
        return [
            chunk[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> pa.ListArray:
        """Encode pre-tokens. Those in the vocabulary map directly to one ID; the rest are merged from their bytes."""
        gap = self._merger.gap
        direct_ids = np.array(
            [self.ranks.get(pre_token, gap) for pre_token in pre_tokens], np.int32
        )
        merge_inputs = [
            b"?" if pre_token in self.ranks else pre_token for pre_token in pre_tokens
        ]
        gap_positions = np.cumsum(
            [0, *(len(merge_input) + 1 for merge_input in merge_inputs)]
        )
        tokens = self._byte_ids[
            np.frombuffer(b" ".join([b"", *merge_inputs, b" "]), np.uint8)
        ]
        tokens[gap_positions] = tokens[-1] = gap
        tokens[gap_positions[:-1][direct_ids != gap] + 1] = direct_ids[
            direct_ids != gap
        ]
        self._merger.merge(tokens)
        token_positions = np.flatnonzero(tokens != gap)
        return pa.ListArray.from_arrays(
            token_positions.searchsorted(gap_positions).astype(np.int32),
            tokens[token_positions],
        )


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file (one Base64 token and its rank per line) from any Hadoop path."""
    fields = HadoopFileSystem(spark, path).read_text(path).split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def token_ids(text: str, tokenizer: Tokenizer) -> Column:
    """Return a column of token IDs for the column named by ``text``. See ``encode_texts`` for details."""
    # Marking the UDF nondeterministic stops Spark from inlining it into every expression that uses its result.
    encode_udf = F.arrow_udf(
        lambda texts: tokenizer.encode(texts), "array<int>"
    ).asNondeterministic()
    return encode_udf(F.expr(sanitize_text(text)))


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text: str = "text",
    carry: PassthroughColumns = None,
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each text in full. Uses no special tokens and does not shuffle.

    Null and empty texts produce an empty list. Ties between pairs are merged leftmost first. A pre-token may span the
    entire text. Letters and digits follow Unicode 16.0. Duplicate rows are preserved, and empty input returns no
    rows.
    """
    encoded_df = docs.select(
        F.expr(pack_passthrough_columns(docs, carry)),
        token_ids(text, tokenizer).alias("token_ids"),
    )
    return unpack_passthrough_columns(encoded_df, "token_ids")


def decode_ids(
    rows: DataFrame,
    tokenizer: Tokenizer,
    *,
    ids: str = "token_ids",
    carry: PassthroughColumns = None,
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, which is valid UTF-8 if the IDs encode a complete text.

    The result is null if the list is null or contains a null or out-of-vocabulary ID.
    """
    decode_udf = F.arrow_udf(lambda id_lists: tokenizer.decode(id_lists), "binary")
    decoded_df = rows.select(
        F.expr(pack_passthrough_columns(rows, carry)),
        decode_udf(F.expr(quoted(ids))).alias("decoded"),
    )
    return unpack_passthrough_columns(decoded_df, "decoded")


def split_into_blocks(
    values: pa.Array, sizes: pa.Array, block_size: int | None = None
) -> list[pa.Array]:
    """Split ``values`` into one or more slices, each a single value or totalling about ``block_size`` by ``sizes``."""
    starts = (
        np.flatnonzero(
            np.diff(sizes.to_numpy().cumsum() // (block_size or _BLOCK_LENGTH))
        )
        + 1
    )
    return [values[start:end] for start, end in pairwise([0, *starts, len(values)])]


def _split_into_chunks(
    texts: pa.Array, split_on_spaces: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into consecutive chunks. Return the chunks and the offsets that delimit each text's chunks.

    ``SPLIT_PATTERN`` matches never contain a space after a visible character, so splitting there preserves pre-tokens.
    """
    texts = pa.concat_arrays([texts.cast(pa.string())])
    text_offsets = np.cumsum([0, *pc.binary_length(texts).to_numpy()], dtype=np.int32)
    data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] < 128)
        )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), texts.buffers()[2]
    )
    return chunks, chunk_offsets.searchsorted(text_offsets)


def _joined(
    lists: pa.ListArray, indices: Sequence[int], offsets: Sequence[int]
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate them within each group delimited by ``offsets``."""
    selected = lists.take(np.asarray(indices, np.int32))
    return pa.ListArray.from_arrays(
        selected.offsets.take(np.asarray(offsets)), selected.values
    )
