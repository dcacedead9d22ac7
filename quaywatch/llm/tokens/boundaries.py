"""Stable boundaries: positions where a text can be split without changing its tokenization.

A BPE tokenizer splits a text into pre-tokens with a regex and then encodes each independently. The two supported
patterns match runs of letters, digits, other symbols or whitespace, and never use lookbehind. So, regardless of the
surrounding context, a pre-token always ends

- between a non-whitespace character and ASCII whitespace, and
- between a letter or digit and a punctuation mark, or between a letter and a digit.

Both still hold after NFC normalisation or lowercasing for the characters listed below. Only an added token, such as
an end-of-text token, can span a boundary of the second kind.
"""

import re
import string
from functools import cache

import numpy as np

from quaywatch.functions.text import WHITE_SPACE

_WHITESPACE = " \t\n\r"

# ASCII letters and digits, hiragana, katakana, common Chinese characters and Korean syllables.
_ALPHANUMERIC = "0-9A-Za-zぁ-ゖァ-ヺ一-龥가-힣"
STABLE_BOUNDARY = re.compile(
    rf'(?<=\S)[{_WHITESPACE}]|(?<=[{_ALPHANUMERIC}])[-.,;:!?/+&"、。，]|(?<=[A-Za-z])[0-9]'
)

# Pre-tokenizer and normalizer steps, as serialized in tokenizer files, for which the boundaries above are proven.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Splitting before these characters as well as whitespace greatly reduces the number of distinct words.
_PUNCTUATION = ".,"


def has_stable_boundaries(definition: dict) -> bool:
    """Return whether the boundaries are stable for the tokenizer described by a parsed ``tokenizers`` file."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            definition[component].get(sequence_key, [definition[component]])
            if definition.get(component)
            else []
        )

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            known_pattern = True
        case [split, {"type": "ByteLevel", "add_prefix_space": False}]:
            known_pattern = split == _WORD_SPLIT
        case _:
            known_pattern = False
    added_token_spans_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
        for token in definition.get("added_tokens", [])
    )
    known_normalizers = all(
        step in _NORMALIZERS for step in get_steps("normalizer", "normalizers")
    )
    return known_pattern and known_normalizers and not added_token_spans_boundary


@cache
def _build_boundary_lookup() -> np.ndarray:
    """Build a boundary lookup table indexed by byte class (1 whitespace, 2 punctuation) and the two preceding bytes."""
    table = np.zeros((3, 256, 256), bool)
    table[1] = table[2, :, list((string.ascii_letters + string.digits).encode())] = True
    for suffix in (space.encode()[-2:] for space in WHITE_SPACE):
        table[1, suffix[0] if len(suffix) == 2 else slice(None), suffix[-1]] = False
    return table


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets of the boundaries before whitespace or punctuation that a 3-byte window can confirm."""
    byte_to_class = bytes(
        (chr(code) in _WHITESPACE) + 2 * (chr(code) in _PUNCTUATION)
        for code in range(256)
    )
    classes = np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    candidates = np.flatnonzero(classes[2:] > 0) + 2
    return candidates[
        _build_boundary_lookup()[
            classes[candidates], data[candidates - 2], data[candidates - 1]
        ]
    ]
