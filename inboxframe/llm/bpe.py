"""Byte-pair encoding and decoding with a vocabulary in the JSON format of ``tokenizers``.

Merges are applied by ``merge_trees``. Only normalization and pre-tokenization are delegated to
``tokenizers``, because their output depends on the exact Unicode tables it was built with.
"""

import json
import pickle
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from inboxframe.llm.merge_trees import GONE, Merges
from inboxframe.llm.tokenizing import (
    TokenIds,
    WordCache,
    ids_type,
    is_plain_token,
    read_tokenizer,
)
from inboxframe.llm.workers import map_column, iter_utf8_bytes

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode(
    docs: DataFrame, tokenizer: str | None = None, packed: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, in one pass and without a shuffle.

    The IDs are an array or, if ``packed``, little-endian unsigned 32-bit integers. Text is never
    truncated, and null is encoded as empty text. No special tokens are added, but any that appear
    in the text map to their IDs. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through, including nulls, unless their names
    collide with an output column.
    """
    tables = _compile_tokenizer(read_tokenizer(tokenizer))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return _id_columns(_load_encoder(tables).encode(texts), packed)

    return map_column(docs, "text", encode_batch, _id_schema(packed))


def decode(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded_text`` from ``token_ids``, accepting either format produced by ``encode``.

    A byte-level vocabulary restores the text exactly. A vocabulary with no decoder produces
    space-separated tokens. Special tokens are kept, while out-of-vocabulary IDs and truncated
    packed IDs are skipped. Null decodes to an empty string. Duplicate rows, other columns and
    empty input are handled as in ``encode``.
    """
    tables = _compile_tokenizer(read_tokenizer(tokenizer))

    def decode_batch(token_ids: pa.Array) -> list[pa.Array]:
        return [_load_decoder(tables).decode(TokenIds.of_arrow(token_ids))]

    return map_column(
        df, "token_ids", decode_batch, "decoded_text string", keep_input=True
    )


def round_trip(
    docs: DataFrame, tokenizer: str | None = None, packed: bool = False
) -> DataFrame:
    """Apply ``encode`` then ``decode``, using one Python worker per task instead of two."""
    tables = _compile_tokenizer(read_tokenizer(tokenizer))

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        tokens = _load_encoder(tables).encode(texts)
        return [*_id_columns(tokens, packed), _load_decoder(tables).decode(tokens)]

    return map_column(
        docs, "text", round_trip_batch, f"{_id_schema(packed)}, decoded_text string"
    )


def _id_columns(tokens: TokenIds, packed: bool) -> list[pa.Array]:
    return [tokens.to_arrow(packed), pa.array(np.diff(tokens.offsets), pa.int64())]


def _id_schema(packed: bool) -> str:
    return f"token_ids {ids_type(packed)}, n_tokens long"


@lru_cache(maxsize=1)
def _compile_tokenizer(tokenizer_json: str) -> bytes:
    """Build an encoder and a decoder backed by flat arrays, and pickle them for the workers.

    Parsing the vocabulary on a worker would retain about 100 MB for that worker's lifetime.
    """
    spec = json.loads(tokenizer_json)
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if spec["model"].get(name)]
    if spec["model"]["type"] != "BPE":
        unsupported.append(f"the model {spec['model']['type']}")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if not all(map(is_plain_token, spec["added_tokens"])):
        unsupported.append("added tokens with options")
    if unsupported:
        raise ValueError(
            f"This tokenizer cannot be used, because of: {', '.join(unsupported)}"
        )
    return pickle.dumps((_WordEncoder(spec), _Decoder(spec)))


class _WordEncoder:
    """Pre-tokenizes strings, maps each character to a symbol ID and applies the BPE merges."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if type(pair) is str else pair
            for pair in spec["model"]["merges"]
        )
        self._merges = Merges(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self.steps_json = json.dumps(
            spec | {"model": spec["model"] | {"vocab": {}, "merges": []}}
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        unknown_code_point = max(ord(token[0]) for token in vocabulary if token) + 1
        self._inner, self._final = np.full((2, unknown_code_point + 1), GONE, np.int32)
        for token, token_id in vocabulary.items():
            if len(token) == 1:
                self._inner[ord(token)] = token_id
            if token and token[1:] == suffix:
                self._final[ord(token[0])] = token_id

    def __call__(self, strings: list[str]) -> TokenIds:
        pieces, special_ids, piece_offsets = [], {}, [0]
        for string in strings:
            for part in self._at_special.split(string):
                if part in self._special:
                    special_ids[len(pieces)] = self._special[part]
                    pieces.append(part[0])
                else:
                    pieces += self._pieces(part)
            piece_offsets.append(len(pieces))
        offsets = np.cumulative_sum(
            list(map(len, pieces)), dtype=int, include_initial=True
        )
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        symbols = self._inner.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._final.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        symbols, offsets = _compact_symbols(symbols, offsets)
        self._merges.apply(symbols, np.diff(offsets))
        symbols, offsets = _compact_symbols(symbols, offsets)
        return TokenIds.of_lengths(symbols, np.diff(offsets[piece_offsets]))

    @cached_property
    def _steps(self) -> tuple:
        tokenizer = Tokenizer.from_str(self.steps_json)
        return tokenizer.normalizer, tokenizer.pre_tokenizer

    def _pieces(self, text: str) -> list[str]:
        normalizer, pre_tokenizer = self._steps
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return [text] if text else []
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]


class _Decoder:
    def __init__(self, spec: dict):
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        self._unknown = max(id_to_token) + 1
        self._is_known = np.isin(np.arange(self._unknown + 1), list(id_to_token))
        self._spellings = pa.array(
            [
                to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(self._unknown)
            ]
        )

    def decode(self, tokens: TokenIds) -> pa.Array:
        ids, offsets = tokens.ids, tokens.offsets
        if not (is_known := self._is_known.take(ids, mode="clip")).all():
            ids, offsets = _compact_symbols(
                np.where(is_known, ids.astype(int), GONE), offsets
            )
        token_bytes = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._spellings.take(ids)
        )
        joined = pc.binary_join(token_bytes, self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in iter_utf8_bytes(joined)],
            pa.string(),
        )


def _compact_symbols(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop symbols marked ``GONE`` and adjust the word offsets to match."""
    keep_mask = symbols != GONE
    return (
        symbols[keep_mask],
        np.cumulative_sum(keep_mask, dtype=int, include_initial=True)[offsets],
    )


def _token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to bytes, using UTF-8 if it has characters outside the alphabet."""
    alphabet = _byte_alphabet()
    return (
        bytes(map(alphabet.get, token))
        if alphabet.keys() >= set(token)
        else token.encode()
    )


@lru_cache
def _byte_alphabet() -> dict[str, int]:
    """Map visible Latin-1 characters to their own bytes, and U+0100 onwards to the other bytes."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | dict(
        zip(map(chr, range(256, 512)), remapped_bytes)
    )


@lru_cache(maxsize=1)
def _load_encoder(tables: bytes) -> WordCache:
    encoder, _ = pickle.loads(tables)
    return WordCache(encoder.steps_json, encoder)


@lru_cache(maxsize=1)
def _load_decoder(tables: bytes) -> _Decoder:
    _, decoder = pickle.loads(tables)
    return decoder
