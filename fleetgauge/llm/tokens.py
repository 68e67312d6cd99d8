"""Encode text as token ids using a ``tokenizers`` JSON file.

Plain byte-level BPE vocabularies are also loaded into ``tiktoken``, which produces the same ids four times as fast.
"""

import json
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# The split regex used by the ByteLevel pre-tokenizer.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matching texts fall back to ``tokenizers``: long whitespace runs overflow the ``tiktoken`` regex engine, and the
# two libraries may disagree on unassigned or recently assigned Unicode code points.
_FALLBACK_TEXT_PATTERN = (
    r"[\s\v\x{85}\p{Z}]{200}|[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}]"
)


class Vocabulary:
    """A tokenizer that is read once and serialised with the tasks, so executors do not need access to its file."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        parsed = json.loads(self._definition)
        self._ranks = _extract_bpe_ranks(parsed)
        self._special = [token["content"] for token in parsed["added_tokens"]]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids, without truncating or adding special tokens. Nulls yield an empty array."""

        @cache
        def get_fallback_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self._definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        @cache
        def get_tiktoken_encoding() -> tiktoken.Encoding:
            return tiktoken.Encoding(
                "bytes",
                pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )

        texts = texts.fill_null("")
        for text, needs_fallback in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, _FALLBACK_TEXT_PATTERN).to_pylist(),
        ):
            if (
                not self._ranks
                or needs_fallback
                or any(token in text for token in self._special)
            ):
                yield np.array(
                    get_fallback_tokenizer().encode(text, add_special_tokens=False).ids,
                    TOKEN_ID_DTYPE,
                )
            else:
                yield np.array(
                    get_tiktoken_encoding().encode_ordinary(text), TOKEN_ID_DTYPE
                )


def _extract_bpe_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None

    # Byte-level vocabularies encode printable Latin-1 bytes as themselves, and the rest as U+0100 onward.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
