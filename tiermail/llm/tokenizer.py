"""Byte-level BPE tokenization that encodes each distinct pre-token only once.

The ``tokenizers`` library applies the merges. This module implements only pre-tokenization,
vectorized over a batch, following the rules of the byte-level regex:

- a pre-token is a run of letters, digits, whitespace or other characters;
- the last whitespace character before non-whitespace is its own pre-token or, if it is a space,
  prefixes the next one;
- an apostrophe that starts a pre-token consumes a contraction suffix such as ``ll``, which ends
  the pre-token.
"""

from __future__ import annotations

import json
import os
import re
import sys
from codecs import charmap_decode
from collections.abc import Mapping
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tiermail.errors import InputError
from tiermail.sources.files import Folder

DEFAULT_FILE = "byte_bpe_50k.json"

# Contraction suffixes that the byte-level regex splits off along with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A regex split boundary depends on at most four characters of context on either side.
PATTERN_REACH_BYTES = 16

# A character's class is the index of the sample it forms one pre-token with, or whitespace if none.
_CLASS_SAMPLES = "a1!"
_BLANK, _UNKNOWN = 3, 4
# Allows lookahead past the end of the last text.
_PADDING = "\n\n\n"

# In the vocabulary, printable Latin-1 bytes map to themselves and the rest map to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_CODE_POINTS = {
    byte: 0x100 + n for n, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE}))
}
_ALPHABET = "".join(
    chr(_NON_PRINTABLE_CODE_POINTS.get(byte, byte)) for byte in range(0x100)
)


def read_tokenizer_json(spark: SparkSession, path: str | None = None) -> str:
    """Read tokenizer JSON from a local path or a URL that Spark can read.

    Defaults to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory. Only plain byte-level BPE is
    accepted, because other tokenizers can't be reproduced exactly one pre-token at a time.
    """
    path = str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    folder, _, name = path.rpartition("/")
    is_remote = "://" in path
    tokenizer_json = (
        Folder(spark, folder).read_text(name)
        if is_remote
        else Path(path).read_text("utf-8")
    )
    if not _is_plain_byte_bpe(json.loads(tokenizer_json)):
        raise InputError(f"{name} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class ByteBpe:
    """Byte-level BPE tokenizer that never applies truncation, padding or post-processing.

    Attributes:
        special: Mapping of special tokens to ids. They are matched anywhere in a text.
        reach: Bytes of context needed on either side to determine a pre-token boundary.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._library = Tokenizer.from_str(tokenizer_json)
        self._model = self._library.model
        added_tokens = self._library.get_added_tokens_decoder()
        self.special = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        self.reach = PATTERN_REACH_BYTES + max(
            map(len, map(str.encode, self.special)), default=0
        )
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def pretokens(self, texts: list[str]) -> pa.LargeListArray:
        """Split each text into special tokens and the pre-tokens that BPE merges apply within."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        special_spans = [
            (offset + match.start(), offset + match.end())
            for token in self.special
            if token in joined
            for offset, text in zip(text_offsets, texts)
            for match in re.finditer(re.escape(token), text)
        ]
        # Pre-tokens never cross a text or special-token boundary.
        boundaries = np.zeros(len(joined) + len(_PADDING), bool)
        boundaries[[*text_offsets, *chain(*special_spans)]] = True
        is_start = self._starts(
            np.frombuffer((joined + _PADDING).encode("utf-32-le"), "<u4"), boundaries
        )
        for start, stop in special_spans:
            is_start[start + 1 : stop] = False

        data = (joined + _PADDING).encode()
        char_offsets = np.flatnonzero(is_start[: len(joined) + 1])
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            char_offsets
        ]
        buffers = map(pa.py_buffer, (byte_offsets, data))
        pieces = pa.LargeStringArray.from_buffers(len(char_offsets) - 1, *buffers)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(char_offsets, text_offsets), pieces
        )

    def ids(self, pretoken: str) -> list[int]:
        """Encode a single pre-token into token ids."""
        if pretoken in self.special:
            return [self.special[pretoken]]
        byte_level_text, _ = charmap_decode(pretoken.encode(), "strict", _ALPHABET)
        return [token.id for token in self._model.tokenize(byte_level_text)]

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id. Unused ids map to empty bytes."""
        byte_decoder = {
            code_point: byte for byte, code_point in _NON_PRINTABLE_CODE_POINTS.items()
        }
        vocabulary = self._library.get_vocab()
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            if token in self.special:
                table[token_id] = token.encode()
            else:
                table[token_id] = token.translate(byte_decoder).encode("latin-1")
        return table

    def _starts(self, code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the code points that start a pre-token."""
        classes = self._classes_of(code_points)
        class_changes = (classes[1:] != classes[:-1]) & ~boundaries[1:]
        is_last_whitespace = class_changes & (classes[:-1] == _BLANK)
        is_start = boundaries.copy()
        is_start[1:] |= class_changes & ~(
            is_last_whitespace & (code_points[:-1] == ord(" "))
        )
        is_start[:-1] |= is_last_whitespace

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            indices = apostrophes
            for offset, letter in enumerate(suffix, 1):
                indices = indices[
                    (code_points[indices + offset] == ord(letter))
                    & ~boundaries[indices + offset]
                ]
            is_start[indices + 1], is_start[indices + 1 + len(suffix)] = False, True
        return is_start

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the library for new ones as letters vary by Unicode version."""
        classes = self._classes.take(code_points)
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        if not len(unclassified := np.unique(code_points[classes == _UNKNOWN])):
            return classes
        for code_point in unclassified:
            matches = (
                i
                for i, sample in enumerate(_CLASS_SAMPLES)
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _BLANK)
        return self._classes.take(code_points)


def lookup_pretokens(
    pretokens: pa.LargeListArray, table: Mapping, data_type: pa.DataType
) -> pa.Array:
    """Map each pre-token to its value in ``table``, with one lookup per distinct pre-token."""
    encoded = pretokens.values.dictionary_encode()
    entries = [
        table[piece] for piece in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    values = pa.array(entries, data_type).take(encoded.indices)
    return pa.LargeListArray.from_arrays(pretokens.offsets, values)


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and spec["normalizer"] is None
        and pre_tokenizer.get("type")
        == (spec["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(
            _can_overlap(a["content"], b["content"])
            for a, b in product(added_tokens, repeat=2)
        )
    )


def _can_overlap(first: str, second: str) -> bool:
    """Return whether occurrences of two special tokens can overlap in a text."""
    is_substring = first != second and second in first
    return is_substring or any(
        second.startswith(first[start:]) for start in range(1, len(first))
    )
