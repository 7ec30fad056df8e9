"""Pre-tokenization: split text into words as configured in a tokenizer file. Merges never cross word boundaries."""

import json
import re
from collections.abc import Iterator

import regex
from tokenizers import Tokenizer

# Default split pattern of the byte-level pre-tokenizer, used unless the tokenizer file disables it.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters that are stable across Unicode versions and unchanged by NFC: Latin, Cyrillic and common punctuation.
_STABLE_UNICODE_RANGES = (
    (0x09, 0x0D),
    (0x20, 0x7E),
    (0xA0, 0x12F),
    (0x131, 0x17F),
    (0x400, 0x45F),
    (0x2010, 0x2027),
)
_STABLE_CHARS = "".join(
    chr(code)
    for first, last in _STABLE_UNICODE_RANGES
    for code in range(first, last + 1)
)
_STABLE_TEXT_PATTERN = re.compile(f"[{re.escape(_STABLE_CHARS)}]*")
_CHARACTER_CLASS_PATTERN = re.compile(r"\[[^\]]*\]|\\p\{\w+\}|\\[sS]")

# A space after a word is a safe chunk boundary: neither normalization nor splitting depends on context across it.
_CHUNK_BOUNDARY_PATTERN = re.compile(r"(?<=\w) ")
_CHUNK_LENGTH = 2048


def iter_text_chunks(text: str) -> Iterator[str]:
    """Yield short chunks of ``text`` that can be pre-tokenized independently."""
    start = 0
    while boundary := _CHUNK_BOUNDARY_PATTERN.search(text, start + _CHUNK_LENGTH):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def byte_alphabet() -> list[str]:
    """Return the character for each byte in a byte-level vocabulary. Space and non-printables map to U+0100 onward."""
    placeholders = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]


class PreTokenizer:
    """Normalizes text and splits it into words.

    Unicode tables differ between versions, and a vocabulary depends on those used by the ``tokenizers`` package.
    Chunks that may contain version-dependent characters therefore fall back to its normalizer and pre-tokenizer.
    """

    def __init__(self, config: dict):
        pattern = _get_split_pattern(
            _get_component_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._pattern = re.compile(
            _CHARACTER_CLASS_PATTERN.sub(_expand_character_class, pattern)
        )
        drops_whitespace = not self._pattern.search(" \n")
        self._lower_case = False
        for step in _get_component_steps(config["normalizer"], "normalizers"):
            match step:
                case {"type": "Lowercase"}:
                    self._lower_case = True
                case {"type": "NFC"}:
                    continue
                case {
                    "type": "Replace",
                    "pattern": {"Regex": r"\s+"},
                    "content": " ",
                } if drops_whitespace:
                    continue
                case _:
                    raise ValueError(f"unsupported normalizer: {step}")
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._authority = Tokenizer.from_str(
            json.dumps({**config, "model": empty_model, "added_tokens": []})
        )
        self._bytes = {ord(char): byte for byte, char in enumerate(byte_alphabet())}

    def words(self, text: str) -> list[str]:
        """Return the normalized words of ``text``, which must not contain special tokens."""
        if _STABLE_TEXT_PATTERN.fullmatch(text):
            return self._pattern.findall(text.lower() if self._lower_case else text)
        normalizer = self._authority.normalizer
        pre_tokenizer = self._authority.pre_tokenizer
        pre_tokens = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer is not None else text
        )
        return [
            word.translate(self._bytes).encode("latin-1").decode()
            for word, _ in pre_tokens
        ]


def _expand_character_class(character_class: re.Match) -> str:
    """Expand a Unicode class to an explicit set of stable characters, so that the faster ``re`` engine can match it."""
    return f"[{re.escape(''.join(regex.findall(character_class[0], _STABLE_CHARS)))}]"


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
