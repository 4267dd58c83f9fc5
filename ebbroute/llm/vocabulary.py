"""Encode batches of texts using a byte-level BPE file from the `tokenizers` library.

Each batch is split at the tokenizer's own word boundaries, and each distinct word is encoded once.
Plain alphabetic words, the vast majority, use vectorised BPE merges. The rest fall back to the
library, which avoids reimplementing its normaliser, split pattern and special tokens.
"""

from __future__ import annotations

import json
import os
from pathlib import Path
from string import ascii_letters

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ebbroute.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    is_space,
    to_list_array,
    iter_slices_by_size,
    texts_to_bytes,
)

_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]{1,48}$"
_PUNCTUATION = '!"#$%&()*,.:;?'
_PROBE_TEXT = "It's 1234567 o'clock.\n\n  Naïve CAFÉ,\tand  so on! \r\nEnd (of)\nprobe"

_BYTES_PER_CALL = 16 << 10
_NO_MERGE_RANK = 2**31 - 1


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    placeholders = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char > " " and char.isprintable() else next(placeholders)
        for char in characters
    ]


def read_tokenizer(path: str) -> dict:
    """Load a serialisable tokenizer definition for executors, with padding and truncation disabled.

    Raises `ValueError` if the tokenizer splits or normalises a probe text in an unsupported way.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    vocab = config["model"]["vocab"]
    suffix = config["model"]["end_of_word_suffix"] or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    special_chars = "".join(token["content"] for token in config["added_tokens"])
    definition = {
        "json": json.dumps(config | {"padding": None, "truncation": None}),
        "merges": np.array(
            [(vocab[a] << 32 | vocab[b], vocab[a + b]) for a, b in pairs]
        ).T.copy(),
        "bytes": np.array(
            [[vocab[char + end] for char in byte_alphabet()] for end in ("", suffix)]
        ),
        "marks_word_ends": bool(suffix),
        "normalises": config["normalizer"] is not None,
        "punctuation": "".join(
            char for char in _PUNCTUATION if char not in special_chars
        ),
    }
    encoder = WordEncoder(definition)
    expected_ids = encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if encoder.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
        raise ValueError(f"{path} does not encode a text word by word.")
    return definition


class WordEncoder:
    """Vectorised BPE encoder that produces the same ids as `tokenizers`, many times faster."""

    def __init__(self, definition: dict):
        self.tokenizer = Tokenizer.from_str(definition["json"])
        self._definition = definition
        self._pairs = pd.Index(definition["merges"][0])
        self._merged = definition["merges"][1]
        self._is_letter, self._is_mark = (
            np.isin(np.arange(256), list(chars.encode()))
            for chars in (ascii_letters, definition["punctuation"])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        data, offsets = texts_to_bytes(texts)
        word_offsets = self._word_bounds(data, offsets)
        dict_array = pc.dictionary_encode(to_binary_array(data, word_offsets))
        words = dict_array.dictionary.cast(pa.large_string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_idx = np.flatnonzero(is_plain)
        fallback_idx = np.flatnonzero(~is_plain)
        encoded = [
            (plain_idx[idx], ids) for idx, ids in self._merge(words.take(plain_idx))
        ]
        for chunk in iter_slices_by_size(
            pc.binary_length(words).to_numpy()[fallback_idx], _BYTES_PER_CALL
        ):
            encoded.append(
                (
                    fallback_idx[chunk],
                    self._ask_library(words.take(fallback_idx[chunk])),
                )
            )
        rows, ids = zip(*encoded)
        ids = (
            pa.concat_arrays(ids)
            .take(np.argsort(np.concatenate(rows)))
            .take(dict_array.indices)
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find word offsets at text starts, punctuation after a letter, and certain whitespace."""
        non_space = data - np.uint8(0x21) < 0x5E
        non_space[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = non_space[:-1] & is_space(data[1:])

        punct_idx = 2 + np.flatnonzero(data[2:] - np.uint8(0x21) < 0x1F)
        prev_byte = data[punct_idx - 1]
        lead_byte = data[punct_idx - 2]
        is_accented = (lead_byte == 0xC3) & (prev_byte & 0x1F != 0x17)
        is_boundary[punct_idx] = self._is_mark[data[punct_idx]] & (
            self._is_letter[prev_byte] | is_accented
        )
        newlines = np.flatnonzero(data[:-1] == ord("\n"))
        is_boundary[newlines + 1] |= is_boundary[newlines] & (
            non_space[newlines + 1] | (data[newlines + 1] == 0xC3)
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right) & _NO_MERGE_RANK

    def _merge(self, words: pa.Array) -> list[tuple[np.ndarray, pa.ListArray]]:
        """Apply BPE merges to all words until none remain. Return (row indices, ids) batches."""
        if self._definition["normalises"]:
            words = pc.utf8_lower(words)
        if self._definition["marks_word_ends"]:
            words = pc.ascii_ltrim(words, " ")
        (data, offsets), (byte_ids, word_end_ids) = (
            texts_to_bytes(words),
            self._definition["bytes"],
        )
        symbols = byte_ids.take(data)
        symbols[offsets[1:] - 1] = word_end_ids.take(data[offsets[1:] - 1])
        symbols = np.insert(symbols, offsets[1:], _NO_MERGE_RANK)
        sizes = np.diff(offsets) + 1
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        rows, finished = np.arange(len(words)), []
        while len(rows) or not finished:
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), sizes_to_offsets(sizes)[:-1]
            )
            active = best >> 32 != _NO_MERGE_RANK
            merge_idx = best[active] & _NO_MERGE_RANK
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx - 1] = self._ranks(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            ranks[merge_idx] = self._ranks(symbols[merge_idx], symbols[merge_idx + 2])
            keep_mask = np.repeat(active, sizes)
            ids = symbols[~keep_mask & (symbols != _NO_MERGE_RANK)].astype(np.int32)
            finished.append(
                (
                    rows[~active],
                    to_list_array(ids, sizes_to_offsets(sizes[~active] - 1)),
                )
            )
            keep_mask[merge_idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            rows = rows[active]
            sizes = sizes[active] - 1
        return finished

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            pa.array(encoding.ids, pa.int32()), sizes_to_offsets(counts)
        )
