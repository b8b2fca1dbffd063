"""Byte-pair encoding and decoding of text columns, with the same results as the ``tokenizers`` library.

Each task splits its texts into chunks at boundaries that no token can span, and encodes each distinct chunk once.
Merges run on contiguous rank arrays (``merges.py``). The library is only used to normalise and pre-tokenize chunks
that are not a plain word, so that its Unicode tables apply. No shuffle is required.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers. Training data loaders read this
layout, and Spark can slice, join and hash it without unpacking it.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tonebridge.llm.merges import ABSORBED, MergeTable, byte_alphabet
from tonebridge.llm.words import map_text_slices, split_buffer, text_bytes
from tonebridge.plans.arrays import ArrowColumn, to_lists

ID_BYTES = 4
# Larger slices benefit more from chunk deduplication.
SLICE_BYTES = 2 << 20
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# The two (normalizer, pre-tokenizer) configurations for which the chunk boundaries are safe.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
SPACE_PRESERVING_CONFIG = (None, BYTE_LEVEL | {"use_regex": True})
LOWER_CASE_WORDS_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            BYTE_LEVEL | {"use_regex": False},
        ],
    },
)


class BytePairTokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file. Rejects files with settings that would change the ids."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        source = Path(path).read_text(encoding="utf-8")
        _require_supported(json.loads(source), path)
        self._shared = spark.sparkContext.broadcast({"source": source})

    def encode(self, text: Column | str) -> Column:
        """Encode the full text without adding tokens, truncating or padding. Null or empty text yields no ids.

        A special token that appears literally in the text is encoded as that token. Each text is processed in full
        regardless of length, which takes tens of times its size in memory.
        """
        spec_bc = self._shared
        return map_text_slices(
            text,
            lambda texts: _get_codec(spec_bc).encode(texts).cast(pa.binary()),
            "binary",
            SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text, including special tokens. Unknown ids are skipped, and null yields an empty string.

        If the file defines no decoder, the token strings are joined with spaces. Invalid UTF-8 bytes are replaced
        with U+FFFD.
        """
        spec_bc = self._shared
        return map_text_slices(
            ids, lambda packed: _get_codec(spec_bc).decode(packed), "string"
        )


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return F.floor(F.octet_length(ids) / ID_BYTES)


def unpack_ids(ids: Column | str) -> Column:
    """Unpack token ids into an integer array. Null yields an empty array."""

    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = text_bytes(packed)
        return to_lists(data.view("<i4"), np.diff(offsets) // ID_BYTES)

    return unpack(ids)


def _require_supported(spec: dict, path: str) -> None:
    model = spec["model"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    violations = {
        "model": model["type"] != "BPE" or any(map(model.get, options)),
        "text preparation": (spec["normalizer"], spec["pre_tokenizer"])
        not in (SPACE_PRESERVING_CONFIG, LOWER_CASE_WORDS_CONFIG),
        "decoder": spec["decoder"] and spec["decoder"]["type"] != "ByteLevel",
        "added tokens": any(
            token[flag] for token in spec["added_tokens"] for flag in flags
        ),
    }
    if unsupported := [section for section, violated in violations.items() if violated]:
        raise ValueError(f"{path}: unsupported {', '.join(unsupported)}")


def _get_codec(spec_bc: Broadcast) -> _Codec:
    """Build the codec once per Python worker and cache it in the broadcast value, which persists across tasks."""
    cache = spec_bc.value
    if "codec" not in cache:
        cache["codec"] = _Codec(json.loads(cache["source"]))
    return cache["codec"]


class _Codec:
    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.table = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        spec_without_vocab = spec | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(spec_without_vocab))
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.byte_of = {
            ord(symbol): byte for byte, symbol in enumerate(byte_alphabet())
        }

        to_bytes = self._bytes if spec["decoder"] else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in model["vocab"].items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self.known = self.spellings.is_valid().to_numpy(zero_copy_only=False)
        self.separator = b"" if spec["decoder"] else b" "

    def encode(self, texts: ArrowColumn) -> pa.Array:
        data, offsets = text_bytes(texts)
        boundaries = self._cuts(data, offsets)
        chunks = pc.dictionary_encode(split_buffer(data, boundaries))
        ids = self._encode_chunks(chunks.dictionary.cast(pa.large_string())).take(
            chunks.indices
        )
        ends = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return split_buffer(
            ids.flatten().to_numpy().astype("<u4", copy=False),
            ID_BYTES * ends.astype(np.int64),
        )

    def decode(self, packed: ArrowColumn) -> pa.Array:
        data, offsets = text_bytes(packed)
        ids = np.minimum(data.view("<u4"), len(self.spellings) - 1)
        known_idx = np.flatnonzero(self.known[ids])
        tokens = to_lists(
            self.spellings.take(ids[known_idx]),
            np.diff(np.searchsorted(known_idx, offsets // ID_BYTES)),
        )
        texts = pc.binary_join(tokens, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find chunk boundaries: after a word's last letter, before whitespace, and after a single line break."""
        padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
        current, prev1, prev2, prev3 = (
            padded[3 - lag : len(padded) - lag] for lag in range(4)
        )
        after_latin_letter = (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
        after_letter = ((prev1 | 32) - ord("a") < 26) | after_latin_letter
        # Every non-ASCII whitespace character starts with one of the bytes C2, E1, E2 or E3.
        after_non_whitespace = (prev1 > 32) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
        is_boundary = after_letter & (current < 128) & ((current | 32) - ord("a") >= 26)
        is_boundary |= after_non_whitespace & ((current == 32) | (current - 9 < 5))
        is_boundary |= (
            (prev1 == 10)
            & (prev2 - 33 < 94)
            & ((current - 33 < 94) | (current == 0xC3))
        )
        for match in re.finditer(self.special.pattern.encode(), data.data):
            is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(chunks, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = chunks.filter(is_plain)
        if self.normalizer is not None:
            words = pc.utf8_lower(pc.ascii_ltrim_whitespace(words))
        splits = [self._split(chunk) for chunk in chunks.filter(~is_plain).to_pylist()]
        parts = [part for split in splits for part in split]
        part_bytes = pa.array(
            [b"?" if isinstance(part, int) else part for part in parts],
            pa.large_binary(),
        )

        data, offsets = text_bytes(
            pa.concat_arrays([words.cast(pa.large_binary()), part_bytes])
        )
        tokens = self.table.merge(data, offsets)
        for index, part in enumerate(parts, len(words)):
            if isinstance(part, int):
                tokens[offsets[index]] = part

        first_word_idx = np.cumsum([0, *[1] * len(words), *map(len, splits)])
        starts = np.flatnonzero(tokens != ABSORBED)
        ids = to_lists(
            tokens[starts].astype(np.uint32),
            np.diff(np.searchsorted(starts, offsets[first_word_idx])),
        )
        return ids.take(
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )

    def _split(self, chunk: str) -> list[bytes | int]:
        """Pre-tokenize a chunk into words (as bytes) and special tokens (as ids)."""
        parts = []
        for index, segment in enumerate(self.special.split(chunk)):
            if index % 2:
                parts.append(self.special_ids[segment])
            else:
                normalized = (
                    segment
                    if self.normalizer is None
                    else self.normalizer.normalize_str(segment)
                )
                parts += [
                    self._bytes(word)
                    for word, _ in self.splitter.pre_tokenize_str(normalized)
                ]
        return parts

    def _bytes(self, symbols: str) -> bytes:
        return symbols.translate(self.byte_of).encode("latin-1")
