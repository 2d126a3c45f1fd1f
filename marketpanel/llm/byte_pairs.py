"""Byte-level BPE encoding with a word-level cache to avoid retokenizing repeated words."""

import json
import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from marketpanel.llm.arrays import lengths_to_offsets, hash_spans, concat_ranges

_CACHE_SLOTS = 1 << 21
_MAX_CACHED_IDS = 1 << 23
_WORDS_PER_CALL = 256


class WordCachedEncoder:
    """Caching encoder that matches the output of a GPT-2 style tokenizer, given its JSON.

    These tokenizers never merge across the start of whitespace, or between a letter and a following
    period or comma. Texts are split at those boundaries, and each piece's token ids are cached in a
    fixed-size table keyed by 64-bit hash. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _uses_gpt2_pretokenizer(json.loads(definition))
        self._keys = np.zeros(_CACHE_SLOTS, np.uint64)
        self._places = np.zeros(_CACHE_SLOTS, np.int64)
        self._pool = np.zeros(_MAX_CACHED_IDS, np.uint32)
        self._used = 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._by_words:
            ids, counts = self._ask(texts)
            return ids, lengths_to_offsets(counts)
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        word_offsets = _find_split_offsets(np.frombuffer(data, np.uint8), text_offsets)
        hashes = hash_spans(data, word_offsets[:-1], np.diff(word_offsets))
        if self._used + len(data) > len(self._pool):
            self._keys[:], self._used = 0, 0
            self._pool = np.zeros(max(_MAX_CACHED_IDS, len(data)), np.uint32)

        slots = (hashes % _CACHE_SLOTS).view(np.int64)
        entries = self._places[slots]
        misses = np.flatnonzero(self._keys[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_words = misses[first_indices]
        spans = zip(
            word_offsets[new_words].tolist(), word_offsets[new_words + 1].tolist()
        )
        new_entries = self._learn([data[start:end] for start, end in spans])
        self._keys[slots[new_words]], self._places[slots[new_words]] = (
            hashes[new_words],
            new_entries,
        )
        entries[misses] = new_entries[inverse]

        counts = entries & 0xFFFFFFFF
        ids = self._pool[concat_ranges(entries >> 32, counts)]
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Append the words' token ids to the pool and return ``start << 32 | count`` per word."""
        ids, counts = self._ask(words)
        entries = (self._used + lengths_to_offsets(counts)[:-1]) << 32 | counts
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return entries

    def _ask(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _WORDS_PER_CALL]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                counts.append(len(encoding))
        return np.array(ids, np.uint32), np.array(counts, np.int64)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordCachedEncoder:
    """Return this Python worker's shared encoder, so its cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCachedEncoder(definition)


def _uses_gpt2_pretokenizer(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens_split_safe = not any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in definition.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and added_tokens_split_safe
    )


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    previous, current = data[:-1], data[1:]
    after_non_space = (previous > 0x20) & (previous < 0x7F)
    # No two-byte UTF-8 character from U+00C0 upwards is whitespace.
    after_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_non_space & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_boundary[1:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
