"""Tokenization with the tokenizers library, encoding each distinct word only once when that gives identical ids."""

from __future__ import annotations

import codecs
import json
import re
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakeshape.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    append_terminator,
)

_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 48

# Words the byte-level pre-tokenizer never splits: an optional space followed by Latin, Greek or Cyrillic letters.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+\z"

# Byte-level BPE maps printable bytes to themselves and all other bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether only the standard byte-level regex splits texts and special tokens contain no whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        [
            pre_tokenizer.get(option)
            for option in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _pair_table(first_bytes: bytes, second_bytes: bytes) -> np.ndarray:
    table = np.zeros((256, 256), bool)
    table[np.ix_(list(first_bytes), list(second_bytes))] = True
    return table


class Encoder:
    """Encodes texts as token ids packed in the NumPy dtype ``id_type``, using a bounded word cache."""

    def __init__(self, definition: str, id_type: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        config = json.loads(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(config)
        self._known: dict[bytes, bytes] = {}

        letters = string.ascii_letters.encode()
        punctuation = string.punctuation.encode()
        whitespace = b" \t\n\r"
        word_starts = letters + bytes(range(0xC3, 0xE0))
        # The last whitespace character before a word is always split from any preceding whitespace.
        # It becomes part of the word only if it is a space.
        self._opens = _pair_table(whitespace, word_starts)
        self._parts = _pair_table(letters + punctuation, whitespace) | _pair_table(
            letters, punctuation
        )
        self._parts |= _pair_table(b"\n", word_starts)
        for token in config["added_tokens"]:
            for pair in pairwise(token["content"].encode()):
                self._parts[pair] = False

    def _packed(self, ids: Iterable[int], lengths: list[int]) -> np.ndarray:
        flat_ids = np.fromiter(ids, self._id_type)
        return to_binary_array(
            flat_ids, lengths_to_offsets(lengths) * flat_ids.itemsize
        ).to_numpy(zero_copy_only=False)

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        """Encode plain words directly with the tokenizer's model, since they need no pre-tokenization."""
        mapped_text, _ = codecs.charmap_decode(
            b"\n".join(words), "strict", _BYTE_LEVEL_ALPHABET
        )
        tokens = list(
            map(
                self._tokenizer.model.tokenize,
                mapped_text.split(_BYTE_LEVEL_ALPHABET[ord("\n")])[: len(words)],
            )
        )
        return self._packed(
            map(attrgetter("id"), chain.from_iterable(tokens)), list(map(len, tokens))
        )

    def _encode_others(self, chunks: np.ndarray) -> np.ndarray:
        ids = [
            self._tokenizer.encode(
                chunk.decode(errors="replace"), add_special_tokens=False
            ).ids
            for chunk in chunks
        ]
        return self._packed(chain.from_iterable(ids), list(map(len, ids)))

    def _encode_distinct(self, distinct_chunks: pa.Array) -> pa.Array:
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, chunks), object, len(chunks))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        texts = distinct_chunks.take(cache_misses).view(pa.large_string())
        is_plain = (
            pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & self._by_word
        )
        encoded[cache_misses[is_plain]] = self._encode_words(
            chunks[cache_misses[is_plain]]
        )
        encoded[cache_misses[~is_plain]] = self._encode_others(
            chunks[cache_misses[~is_plain]]
        )
        if len(self._known) >= _MAX_CACHED_WORDS:
            self._known.clear()
        cacheable = cache_misses[
            pc.binary_length(texts).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        ]
        self._known.update(zip(chunks[cacheable], encoded[cacheable], strict=True))
        return pa.array(encoded, pa.large_binary())

    def _cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text boundaries and the offsets where the tokenizer splits regardless of context."""
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._by_word:
            pairs = content[:-1].astype(np.intp) << 8 | content[1:]
            is_boundary[:-2] = self._opens.take(pairs)
            is_boundary[offsets - 1] = False
            is_boundary[1:-1] |= self._parts.take(pairs)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Return the packed token ids of each text, terminated by ``end_id``."""
        content, offsets = flatten_bytes(texts)
        chunk_offsets = self._cuts(content, offsets)
        chunks = to_binary_array(content, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._encode_distinct(chunks.dictionary).take(chunks.indices)
        )
        terminated = append_terminator(
            ids,
            id_offsets[np.searchsorted(chunk_offsets, offsets)],
            np.array(end_id, self._id_type).tobytes(),
        )
        return to_binary_array(*terminated).cast(pa.binary())


@lru_cache(maxsize=1)
def load_encoder(definition: str, id_type: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks in each Python worker."""
    return Encoder(definition, id_type)
