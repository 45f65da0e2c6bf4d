"""Fast, corpus-scale text encoding using a `tokenizers` file."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from playmart.llm.batches import concat_ranges

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]


def create_encoder(tokenizer_json: str) -> PlainEncoder | WordwiseEncoder:
    """Create the fastest compatible encoder. Special tokens in the input are encoded as text."""
    spec = json.loads(tokenizer_json)
    return (
        WordwiseEncoder(spec)
        if _is_plain_byte_level(spec)
        else PlainEncoder(tokenizer_json)
    )


class PlainEncoder:
    """Encodes each text directly with the underlying tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        encoded = (
            self._tokenizer.encode(t.decode(), add_special_tokens=False) for t in texts
        )
        return [np.array(encoding.ids, "<u4") for encoding in encoded]


class WordwiseEncoder:
    """Encodes each distinct word in a batch once.

    A byte-level tokenizer always splits before a space followed by non-whitespace, so a text's
    token ids are the concatenated ids of its words. Most words are duplicates, so this saves work.
    """

    def __init__(self, spec: dict) -> None:
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        added_ids = {token["id"] for token in spec["added_tokens"]}
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token_id not in added_ids
        }
        self._merger = tiktoken.Encoding(
            "words", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._is_solid = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        words, text_bounds = self._words(texts)
        dict_encoded = pc.dictionary_encode(words)
        ids, starts, lengths = self._encode_each(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        return [
            ids[concat_ranges(starts[idx], lengths[idx])]
            for idx in np.split(indices, text_bounds[1:-1])
        ]

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each word's leading space. Return the words and per-text offsets."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._is_solid[data[spaces + 1]]
        is_boundary[text_starts[text_starts > 0] - 1] = False
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return words, np.searchsorted(offsets, text_starts)

    def _encode_each(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids for `words`, with each word's start offset and length.

        Words with one leading space cannot merge with preceding text, so they are encoded in one
        call and separated by byte length. The rest, which start a text, are encoded individually.
        """
        is_batchable = pc.match_substring_regex(words, r"^ [^\s\x0B\xC2\xE1-\xE3]")
        batched = words.filter(is_batchable)
        unbatched = words.filter(pc.invert(is_batchable))
        sizes = pc.binary_length(batched).to_numpy()
        text = bytes(batched.buffers()[2] or b"")[: sizes.sum()].decode()
        ids = self._merger.encode_to_numpy(text, disallowed_special=())
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum(sizes), side="right"
        )
        unbatched_ids = [
            self._merger.encode_ordinary(word.decode())
            for word in unbatched.to_pylist()
        ]

        order = np.argsort(~is_batchable.to_numpy(zero_copy_only=False), kind="stable")
        counts = np.r_[
            np.diff(ends, prepend=0), [len(x) for x in unbatched_ids]
        ].astype(np.int32)
        starts, lengths = np.empty((2, len(words)), np.int32)
        starts[order], lengths[order] = np.cumsum(counts) - counts, counts
        return (
            np.concatenate([ids, np.fromiter(chain(*unbatched_ids), "<u4")]),
            starts,
            lengths,
        )


def _is_plain_byte_level(spec: dict) -> bool:
    """Return True for byte-level BPE with standard pre-tokenization and ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(model.get(option) for option in unsupported_options)
        or not all(token["special"] for token in spec["added_tokens"])
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))
