"""Tokenization from a `tokenizers` file, with a per-worker cache of encoded words.

Byte-level BPE never merges across the boundaries of its pre-tokenizer regex. Texts are therefore
split where that regex is guaranteed to split, and previously seen words are read from the cache.
This is many times faster and gives the same ids. Other tokenizer types encode whole texts.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stallbook.llm.texts import batched

_BYTES_AT_ONCE = 8 << 20
_REMEMBERED_BYTES = 12 << 20
_ENCODE_BATCH_SIZE = 1 << 16

_LETTER = 1
_STOP = 2
_SOLID = 4
_SPACE = 8
_NEWLINE = 16
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] |= _LETTER
_BYTE_CLASSES[list(b".,;:!?\n")] |= _STOP
# Leading bytes of characters that are neither whitespace nor the start of a special token.
_BYTE_CLASSES[np.r_[0x21 : ord("<"), ord("=") : 0x7F, 0xC3:0xE1, 0xE4:0xF5]] |= _SOLID
_BYTE_CLASSES[ord(" ")] |= _SPACE
_BYTE_CLASSES[ord("\n")] |= _NEWLINE


class Encoder:
    """Encode texts as packed little-endian token ids of `dtype`, without adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_splitting(json.loads(definition))
        self._words = self._ids = pa.array([], pa.large_binary())
        self.dtype = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text. Invalid bytes are decoded as U+FFFD."""
        batches = batched((text.as_py() for text in texts), len, _BYTES_AT_ONCE)
        # Release memory explicitly, or Arrow retains the freed lookup tables during other stages.
        pool = pa.default_memory_pool()
        chunks = [pa.array([], pa.binary())]
        for batch in batches:
            chunks.append(self._encode(batch))
            pool.release_unused()
        encoded = pa.concat_arrays(chunks)
        chunks.clear()
        pool.release_unused()
        return encoded

    def _encode(self, texts: list[bytes]) -> pa.Array:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = (
            _word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        # Cached words go first so they keep their dictionary indices; new words are appended.
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, slice_by_offsets(data, word_offsets)]
        ).dictionary_encode()
        words = dict_array.dictionary
        uncached_batches = batched(
            words[num_cached:].to_pylist(), len, _ENCODE_BATCH_SIZE
        )
        ids = pa.concat_arrays([self._ids, *map(self._tokenize, uncached_batches)])
        num_to_cache = (
            np.searchsorted(get_offsets(words), _REMEMBERED_BYTES, "right") - 1
        )
        self._words, self._ids = words[:num_to_cache], ids[:num_to_cache]

        encoded = ids.take(dict_array.indices[num_cached:])
        id_offsets = get_offsets(encoded)[np.searchsorted(word_offsets, text_offsets)]
        return slice_by_offsets(encoded.buffers()[2] or b"", id_offsets).cast(
            pa.binary()
        )

    def _tokenize(self, words: list[bytes]) -> pa.Array:
        texts = [word.decode(errors="replace") for word in words]
        ids = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        packed = np.fromiter(chain.from_iterable(ids), self.dtype)
        return slice_by_offsets(
            packed, np.cumsum([0, *map(len, ids)]) * self.dtype.itemsize
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return a per-process encoder so that later tasks can reuse its word cache."""
    return Encoder(definition)


def slice_by_offsets(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_offsets(values: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )


def _supports_word_splitting(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    special_tokens = [token["content"].encode() for token in definition["added_tokens"]]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(
            token["lstrip"] or token["rstrip"] for token in definition["added_tokens"]
        )
        and all(
            token.startswith(b"<") and not _word_starts(token).any()
            for token in special_tokens
        )
    )


def _word_starts(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where the pre-tokenizer splits regardless of wider context."""
    byte_classes = np.frombuffer(
        b"\0\0" + data.translate(_BYTE_CLASSES.tobytes()) + b"\0\0", np.uint8
    )

    def has_class(shift: int, byte_class: int) -> np.ndarray:
        return byte_classes[2 + shift : 3 + shift + len(data)] & byte_class != 0

    return (
        has_class(0, _SPACE) & has_class(1, _SOLID)
        | has_class(-1, _LETTER) & has_class(0, _STOP)
        | has_class(-2, _SOLID) & has_class(-1, _NEWLINE) & has_class(0, _SOLID)
    )
