"""Fast encoding path for plain byte-level BPE tokenizers."""

import json
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import tiktoken

from marketmill.llm.tokens import chunks

# The split pattern used by the byte-level pre-tokenizer.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters whose classes are stable across Unicode versions, so tiktoken and tokenizers agree on them.
_SHORT_LATIN_PATTERN = r"[\t\n\r -~\xc0-\u024f]{1,100}"


def _build_char_to_byte_map() -> dict[int, int]:
    """Map code points from 256 up to the bytes they represent in a byte-level vocabulary. Visible bytes need no entry."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(remapped_bytes, 256))


def _is_rank_ordered_bpe(settings: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE whose merges produce consecutive ids starting at 256."""
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    unsupported_options = [
        settings.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


class _TiktokenEncoder:
    """Encodes short Latin chunks that have no added tokens with tiktoken, and all others with ``fallback_encoder``."""

    def __init__(self, settings: dict, fallback_encoder: chunks.ChunkEncoder):
        self._general = fallback_encoder
        self._separator = 256 + len(settings["model"]["merges"])
        char_to_byte = _build_char_to_byte_map()
        vocab_items = settings["model"]["vocab"].items()
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): rank
            for token, rank in vocab_items
            if rank < self._separator
        }
        special_tokens = {chunks.SEPARATOR: self._separator}
        self._ranks = tiktoken.Encoding(
            "ranks",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        added_tokens_pattern = (
            "|".join(
                re.escape(token["content"])
                for token in settings.get("added_tokens", ())
            )
            or "(?!)"
        )
        self._is_ordinary = re.compile(
            f"(?s)(?!.*(?:{added_tokens_pattern})){_SHORT_LATIN_PATTERN}"
        ).fullmatch

    def __call__(self, new: Sequence[str]) -> pa.ListArray:
        use_tiktoken = np.fromiter(map(self._is_ordinary, new), bool, len(new))
        chunk_array = np.array(new, object)
        text = chunks.SEPARATOR.join([*chunk_array[use_tiktoken], ""])
        ids = self._ranks.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        combined_ids = pa.concat_arrays(
            [
                self._general(chunk_array[~use_tiktoken]),
                chunks.split_on_separator(ids, self._separator),
            ]
        )
        return combined_ids.take(np.argsort(np.argsort(use_tiktoken, kind="stable")))


def create_encoder(tokenizer_json: bytes) -> Callable[[Sequence[str]], pa.ListArray]:
    """Return a chunk encoder that produces the same ids as the tokenizers library for this tokenizer JSON."""
    settings = json.loads(tokenizer_json)
    fallback_encoder = chunks.ChunkEncoder(chunks.load_tokenizer(tokenizer_json))
    return (
        _TiktokenEncoder(settings, fallback_encoder)
        if _is_rank_ordered_bpe(settings)
        else fallback_encoder
    )
