"""Count tokens for a byte-level BPE vocabulary without producing token ids.

Each pre-token starts as a linked list with one symbol per byte. A heap yields the lowest-ranked
adjacent pair to merge until no ranked pair remains. The token count is the initial number of
symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import re
import string
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tillscope.llm.tasks import map_text_batches, per_worker
from tillscope.llm.tokenizer_files import broadcast_tokenizer
from tillscope.llm.words import WordCache, EncodedTexts

# UTF-8 lead bytes of all whitespace and control characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

# Tokenizer options that are unsupported because they would change the counts.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, the token count of each row's full `text`, without a shuffle.

    Null and empty texts have zero tokens. A special token in the text counts as one token. Rows
    are counted independently, so duplicate rows and null ids are preserved. An existing `n_tokens`
    column is replaced. Raises ValueError unless the tokenizer is plain byte-level BPE.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    config = json.loads(definition.value)
    _require_plain_byte_level(config)
    special_tokens = [token.encode() for token in _added_tokens(config)]

    def count_tokens(texts: pa.Array) -> pa.Array:
        chunks = _split_into_chunks(texts, special_tokens)
        counter = per_worker(_build_chunk_counter, definition.value)
        counts = np.array(counter(chunks.vocabulary), np.int64)
        cumulative_counts = np.concatenate([[0], np.cumsum(counts[chunks.codes])])
        return pa.array(np.diff(cumulative_counts[chunks.offsets]))

    return docs.withColumn(
        "n_tokens", map_text_batches(docs.sparkSession, count_tokens, "long", "text")
    )


def count_symbols(pre_token: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the symbols left after all BPE merges, applied by lowest rank, then left to right."""
    symbols: list[str | None] = [None, *pre_token, None]
    prev_index = list(range(-1, len(symbols) - 1))
    next_index = list(range(1, len(symbols) + 1))
    pairs = enumerate(zip(pre_token, pre_token[1:]), start=1)
    heap = [(ranks[pair], left) for left, pair in pairs if pair in ranks]
    heapq.heapify(heap)

    num_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left], symbols[right] = symbols[left] + symbols[right], None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        num_merges += 1
        for start in (prev_index[left], left):
            if (
                rank := ranks.get((symbols[start], symbols[next_index[start]]))
            ) is not None:
                heapq.heappush(heap, (rank, start))
    return len(pre_token) - num_merges


def _byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _split_into_chunks(texts: pa.Array, special_tokens: list[bytes]) -> EncodedTexts:
    """Split texts into word-sized chunks whose token counts can be computed separately and cached.

    The tokenizer always starts a new pre-token at the last whitespace before a visible character,
    after that whitespace unless it is a plain space, and at punctuation that follows a letter.
    Splits that could fall inside one of `special_tokens`, or the whitespace before it, are skipped.
    """
    is_ambiguous = _byte_lookup_table(
        [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in special_tokens)]
    )
    is_punct = _byte_lookup_table(
        set(string.punctuation.encode()).difference(*special_tokens)
    )
    is_letter = _byte_lookup_table(string.ascii_letters.encode())

    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    text_bytes = np.frombuffer(data_buffer, np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[text_offsets] = True
    whitespace_pos = np.flatnonzero(
        (text_bytes[:-1] == ord(" ")) | (text_bytes[:-1] == ord("\n"))
    )
    whitespace_pos = whitespace_pos[
        ~(
            is_ambiguous[text_bytes[whitespace_pos + 1]]
            | is_boundary[whitespace_pos + 1]
        )
    ]
    is_boundary[whitespace_pos] = True
    is_boundary[whitespace_pos[text_bytes[whitespace_pos] != ord(" ")] + 1] = True
    punct_pos = np.flatnonzero(is_punct[text_bytes[1:]]) + 1
    is_boundary[punct_pos[is_letter[text_bytes[punct_pos - 1]]]] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(text_bytes)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(chunk_offsets) - 1, buffers)
    return EncodedTexts.of(chunks, np.searchsorted(chunk_offsets, text_offsets))


def _build_chunk_counter(definition: str) -> WordCache:
    config = json.loads(definition)
    merges = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
    special_token_pattern = re.compile(
        "|".join(map(re.escape, _added_tokens(config))) or "(?!)"
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_chunk_tokens(chunk: bytes) -> int:
        segments = special_token_pattern.split(chunk.decode(errors="replace"))
        pre_tokens = (
            pre_token for segment in segments for pre_token, _ in pre_tokenize(segment)
        )
        return (
            len(segments)
            - 1
            + sum(count_symbols(pre_token, ranks) for pre_token in pre_tokens)
        )

    return WordCache(lambda chunks: map(count_chunk_tokens, chunks))


def _added_tokens(config: dict) -> list[str]:
    return sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, _UNSUPPORTED_MODEL_OPTIONS),
        *(re.search(r"\s", token) for token in _added_tokens(config)),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "token counts need a plain byte-level BPE tokenizer without a normalizer"
        )
