"""Load byte-level BPE vocabularies from driver-local files as token-to-rank mappings."""

import base64
import json
from pathlib import Path

# Pre-tokenization regex for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in tokenizer JSON. The rest map to code points from U+0100 upwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def read_rank_file(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_tokenizer_json(path: str) -> dict[bytes, int]:
    """Read a ``tokenizers`` file. It must be plain byte-level BPE, with ids in merge order."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    ]
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if merged_tokens != sorted(set(merged_tokens), key=vocab.get):
        raise ValueError(f"the ids of {path} do not follow the order of its merges")
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))
    tokens = [*(token for token in vocab if len(token) == 1), *merged_tokens]
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
