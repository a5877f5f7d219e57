"""Text encoding from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# tiktoken's regex engine overflows its stack on runs of about a million characters.
_MAX_RANKED_CHARS = 400_000
_CHARS_PER_CHUNK = 100_000
_SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")


def _extract_bpe_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    affixes = model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not (affixes or model.get("dropout") or config.get("normalizer"))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or " " in token["content"] for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    # Printable bytes other than space map to themselves; the rest map to code points from U+0100.
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_map = dict(enumerate(remapped, start=0x100))
    alphabet = [chr(code) for code in [*range(256), *byte_map] if code not in remapped]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    ids = [vocab[token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not vocab.keys() >= set(alphabet):
        return None
    return {
        t.translate(byte_map).encode("latin-1"): vocab[t]
        for t in alphabet + merged_tokens
    }


def _split_long_text(text: str) -> Iterator[str]:
    """Split long text into chunks at byte-level pre-tokenizer boundaries."""
    start = 0
    while boundary := _SPACE_AFTER_WORD.search(text, start + _CHARS_PER_CHUNK):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def load_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Build a function that encodes text to token ids without adding special tokens.

    ``tokenizers`` spends most of its time computing offsets, which are not needed here. For a plain
    byte-level BPE, tiktoken produces the same ids from the merge ranks several times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    ranks = _extract_bpe_ranks(json.loads(tokenizer_json))

    def encode_with_tokenizers(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    if ranks is None:
        return encode_with_tokenizers
    tiktoken_encoding = tiktoken.Encoding(
        "plain", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_chunk(text: str) -> np.ndarray:
        if len(text) > _MAX_RANKED_CHARS or any(
            token in text for token in added_tokens
        ):
            return encode_with_tokenizers(text)
        return tiktoken_encoding.encode_to_numpy(text, disallowed_special=())

    return lambda text: np.concatenate(
        [encode_chunk(chunk) for chunk in _split_long_text(text)]
    )
