"""Tokenizer loading and word-level token caching, shared by encoding and the token store."""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inboxframe.llm.hashing import sliding_uint64_view, mix64
from inboxframe.llm.workers import to_binary_array, flatten_to_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Each cache slot takes 56 bytes: a word of up to 23 bytes, its length, its token IDs and their count.
CACHED_WORDS = 1 << 19
LONGEST_CACHED_WORD = 23
MOST_CACHED_IDS = 7
WORDS_PER_CALL = 1 << 14
# Standard pre-tokenizer pattern: contractions, words, digits and punctuation. No match spans whitespace.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_ID = np.dtype("<u4")
_ID_PLACES = np.arange(MOST_CACHED_IDS, dtype=_ID)
_FIRST_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_ASCII_SPACES = list(b" \t\n\v\f\r")
_ASCII_LETTERS = list(ascii_letters.encode())
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The contents are sent to the tasks, so the file only needs to exist on the driver.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


@dataclass(frozen=True)
class TokenIds:
    """Concatenated token IDs for a batch of texts. Text ``i`` starts at ``offsets[i]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, ids: np.ndarray, lengths: np.ndarray | list[int]) -> "TokenIds":
        """Build from a flat array of token IDs and the token count of each text."""
        return cls(
            ids.astype(_ID), np.cumulative_sum(lengths, dtype=int, include_initial=True)
        )

    @classmethod
    def of_lists(cls, id_lists: list[list[int]]) -> "TokenIds":
        """Build from one list of token IDs per text."""
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(id_lists), _ID), list(map(len, id_lists))
        )

    @classmethod
    def of_arrow(cls, column: pa.Array) -> "TokenIds":
        """Parse either ``to_arrow`` format, treating nulls as empty and dropping truncated packed IDs."""
        if pa.types.is_list(column.type):
            lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            return cls.of_lengths(
                pc.fill_null(column.flatten(), -1).to_numpy(), lengths
            )
        data, offsets = flatten_to_bytes(column)
        counts, trailing_bytes = np.divmod(np.diff(offsets), _ID.itemsize)
        if trailing_bytes.any():
            data = data[
                np.arange(len(data))
                < np.repeat(offsets[1:] - trailing_bytes, np.diff(offsets))
            ]
        return cls(
            data.view(_ID), np.cumulative_sum(counts, dtype=int, include_initial=True)
        )

    def to_arrow(self, packed: bool) -> pa.Array:
        """Return each text's IDs as an integer list or, if ``packed``, as little-endian uint32 bytes."""
        if packed:
            return to_binary_array(self.ids, self.offsets * _ID.itemsize)
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.ids.view(np.int32)
        )


def ids_type(packed: bool) -> str:
    """Return the Spark type of the output of ``TokenIds.to_arrow``."""
    return "binary" if packed else "array<int>"


class WordCache:
    """Encodes texts word by word, calling ``encode`` only on cache misses.

    A word includes its leading whitespace. Texts are not split if the tokenizer could form tokens
    across word boundaries, so the result always matches encoding the whole text. The cache is
    direct-mapped and backed by two fixed-size arrays: a word's hash selects its slot, and a byte
    comparison confirms the hit.
    """

    def __init__(
        self,
        tokenizer_json: str,
        encode: Callable[[list[str]], TokenIds],
        slots: int | None = None,
    ):
        slots = slots or CACHED_WORDS
        self._may_cut = _respects_word_boundaries(json.loads(tokenizer_json))
        self._encode = encode
        self._keys = np.zeros((slots, (LONGEST_CACHED_WORD + 1) // 8), np.uint64)
        self._counted_ids = np.zeros((slots, MOST_CACHED_IDS + 1), _ID)

    def encode(self, texts: pa.Array) -> TokenIds:
        """Encode each text to token IDs, treating nulls as empty."""
        data, offsets = flatten_to_bytes(texts)
        boundaries = (
            np.sort(np.append(offsets, _word_ends(data))) if self._may_cut else offsets
        )
        words = to_binary_array(data, boundaries).dictionary_encode()
        frequencies = np.bincount(
            words.indices.to_numpy(), minlength=len(words.dictionary)
        )
        word_tokens = TokenIds.of_arrow(
            self._packed_ids(words.dictionary, frequencies).take(words.indices)
        )
        return TokenIds(
            word_tokens.ids, word_tokens.offsets[np.searchsorted(boundaries, offsets)]
        )

    def _packed_ids(self, words: pa.Array, uses: np.ndarray) -> pa.Array:
        keys, fits_key = _word_keys(words)
        slots = reduce(lambda acc, x: mix64(acc + x), keys.T) % len(self._keys)
        is_hit = fits_key & (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        misses = misses[np.argsort(-uses[misses], kind="stable")]
        cached = self._counted_ids[slots[hits]]
        results = [
            TokenIds.of_lengths(cached[:, 1:][_ID_PLACES < cached[:, :1]], cached[:, 0])
        ]
        # On a collision, cache the most frequent new word. Never evict an entry hit in this call.
        is_pinned = np.zeros(len(self._keys), bool)
        is_pinned[slots[hits]] = True
        for start in range(0, len(misses), WORDS_PER_CALL):
            chunk = misses[start : start + WORDS_PER_CALL]
            texts = words.take(chunk).to_numpy(zero_copy_only=False)
            results.append(
                tokens := self._encode(
                    [text.decode(errors="replace") for text in texts]
                )
            )
            counts = np.diff(tokens.offsets)
            cacheable = np.flatnonzero(
                fits_key[chunk] & (counts <= MOST_CACHED_IDS) & ~is_pinned[slots[chunk]]
            )
            target_slots, first_indices = np.unique(
                slots[chunk[cacheable]], return_index=True
            )
            to_cache = cacheable[first_indices]
            ids = np.append(tokens.ids, _ID_PLACES)[
                tokens.offsets[to_cache, None] + _ID_PLACES
            ]
            self._keys[target_slots], is_pinned[target_slots] = (
                keys[chunk[to_cache]],
                True,
            )
            self._counted_ids[target_slots] = np.column_stack([counts[to_cache], ids])
        input_order = np.argsort(np.append(hits, misses))
        return pa.concat_arrays(
            [tokens.to_arrow(packed=True) for tokens in results]
        ).take(input_order)


def _word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return cache keys packing each word's bytes and length, and a mask of the words that fit."""
    data, offsets = flatten_to_bytes(words)
    lengths = np.diff(offsets)
    starts = np.arange(0, LONGEST_CACHED_WORD, 8)
    padded = np.append(data, np.zeros(LONGEST_CACHED_WORD + 1, np.uint8))
    keys = sliding_uint64_view(padded)[offsets[:-1, None] + starts]
    keys &= _FIRST_BYTES[np.clip(lengths[:, None] - starts, 0, 8)]
    keys[:, -1] |= (lengths + 1).astype(np.uint64) << np.uint64(56)
    return keys, lengths <= LONGEST_CACHED_WORD


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Find offsets of ASCII whitespace after non-whitespace, and of commas or periods after a letter."""
    is_space_or_control = data <= 0x20
    spaces = np.flatnonzero(is_space_or_control[1:] & ~is_space_or_control[:-1]) + 1
    preceding_bytes = (
        data[np.maximum(spaces - 2, 0)].astype(np.uint16) << 8 | data[spaces - 1]
    )
    is_end = np.isin(data[spaces], _ASCII_SPACES) & ~np.isin(
        preceding_bytes, _WIDE_SPACE_ENDINGS
    )
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    return np.append(
        spaces[is_end], punctuation[np.isin(data[punctuation - 1], _ASCII_LETTERS)]
    )


def _respects_word_boundaries(spec: dict) -> bool:
    """Return whether every tokenizer step is known to stay within word boundaries."""
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    pre_tokenizers = list(_steps(spec["pre_tokenizer"], "pretokenizers"))
    splits_words = [
        (step.get("pattern"), step.get("behavior"), step.get("invert"))
        == ({"Regex": WORD_SPLIT}, "Removed", True)
        for step in pre_tokenizers
    ]
    return (
        all(
            step["type"] in ("NFC", "Lowercase") or step == collapse_whitespace
            for step in _steps(spec["normalizer"], "normalizers")
        )
        and all(
            is_word_split
            or (step["type"] == "ByteLevel" and not step["add_prefix_space"])
            for step, is_word_split in zip(pre_tokenizers, splits_words)
        )
        and (any(splits_words) or any(step["use_regex"] for step in pre_tokenizers))
        and all(is_plain_token(token) for token in spec["added_tokens"])
    )


def is_plain_token(added: dict) -> bool:
    """Return whether an added token is a single word that matches literally in any context."""
    options = (
        added[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return bool(re.fullmatch(r"[^\s,.]+", added["content"])) and not any(options)


def _steps(component: dict | None, children_key: str) -> Iterator[dict]:
    if component and component["type"] == "Sequence":
        for child in component[children_key]:
            yield from _steps(child, children_key)
    elif component:
        yield component
