"""Batch text encoding with the `tokenizers` library, using a cache to avoid re-encoding repeated words.

A byte-level BPE never merges across the space that starts a word, or between a word and its trailing punctuation.
Texts are split at these boundaries, the library encodes the pieces missing from the worker's cache, and the ids are
gathered from a lookup table. The result is identical to encoding each whole text, at a fraction of the cost. Other
tokenizers fall back to encoding whole texts.
"""

import json
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.batches import Ragged

_REMEMBERED_PIECES = 650_000
_PIECES_PER_CALL = 2048
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class TextEncoder:
    """Encodes text without adding special tokens, truncating or padding. Takes a tokenizer file's JSON content."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level_bpe(config)

        self._begins_word = np.arange(256) > 32
        self._begins_word[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
        self._ends_word = np.isin(np.arange(256), list(b".,:;!?"))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            content_bytes = token["content"].encode()
            self._begins_word[content_bytes[0]] = self._ends_word[
                list(content_bytes)
            ] = False
            self._token_bytes[token["id"]] = len(content_bytes)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text. Input must be valid UTF-8."""
        if not self._by_words:
            strings = texts.as_binary().cast(pa.string()).to_pylist()
            ids = [
                np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids,
                    np.uint32,
                )
                for text in strings
            ]
            return Ragged.with_sizes(np.concatenate(ids), list(map(len, ids)))

        boundaries = self._cuts(texts)
        pieces = Ragged(texts.values, boundaries).as_binary().dictionary_encode()
        indices = pieces.indices.to_numpy()
        lookup_table = self._look_up(pieces.dictionary)
        ids = lookup_table.pieces(
            lookup_table.offsets[indices], lookup_table.sizes()[indices]
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _cuts(self, texts: Ragged) -> np.ndarray:
        current_bytes = texts.values[:-1]
        next_bytes = texts.values[1:]
        is_letter = (current_bytes | 32) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[:-2] = (
            (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
        ) & self._begins_word[next_bytes]
        # A text's last byte is followed by the next text, whose first word must not trigger a split.
        is_boundary[texts.offsets - 1] = False
        is_boundary[1:-1] |= is_letter & self._ends_word[next_bytes]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: pa.Array) -> Ragged:
        """Return the token ids of distinct pieces, encoding cache misses.

        The cache keeps the first pieces a worker sees, which tend to include the frequent ones.
        """
        cache_keys = pieces.to_numpy(zero_copy_only=False)
        packed_ids = np.array(list(map(self._known.get, cache_keys)), object)
        misses = np.flatnonzero(np.equal(packed_ids, None))
        packed_ids[misses] = (
            self._encode_pieces(pieces.take(misses))
            .as_binary()
            .to_numpy(zero_copy_only=False)
        )
        remaining_capacity = max(_REMEMBERED_PIECES - len(self._known), 0)
        self._known.update(
            islice(zip(cache_keys[misses], packed_ids[misses]), remaining_capacity)
        )
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        return Ragged.with_sizes(np.frombuffer(b"".join(packed_ids), np.uint32), sizes)

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Encode pieces in batches. Tokens cover each piece exactly, so their byte lengths give the piece boundaries."""
        chunks = [np.empty(0, np.uint32)]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            words = (
                pieces[start : start + _PIECES_PER_CALL]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoded,) = self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            chunks.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(chunks)
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]),
                Ragged.of_bytes(pieces).offsets,
                "right",
            ),
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE that leaves text unchanged and starts a token at every word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )
