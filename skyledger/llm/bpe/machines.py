"""Encoder and decoder for byte-level BPE vocabularies in the JSON format of the ``tokenizers`` package."""

import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from skyledger.llm.bpe.splitting import PreTokenizer, byte_alphabet, iter_text_chunks
from skyledger.llm.bpe.transducer import Merge, MergeTransducer

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64


class Encoder(dict):
    """Encodes text as token ids. The dict itself is a bounded cache from short words to their packed ids."""

    def __init__(self, config: dict):
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        if any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ):
            raise ValueError(
                "dropout, subword prefixes and ignored merges are not supported"
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.transducer = MergeTransducer(
            [Merge(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._splitter = PreTokenizer(config)
        self._symbols = [vocabulary[char] for char in byte_alphabet()]
        self._last_symbols = [
            vocabulary[char + (model.get("end_of_word_suffix") or "")]
            for char in byte_alphabet()
        ]
        self._special = {
            token["content"]: array("i", [token["id"]]).tobytes()
            for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __missing__(self, word: str) -> bytes:
        word_bytes = word.encode()
        symbols = chain(
            map(self._symbols.__getitem__, word_bytes[:-1]),
            (self._last_symbols[word_bytes[-1]],),
        )
        packed_ids = array("i", self.transducer.transduce(symbols)).tobytes()
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word_bytes) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids

    def stream(self, text: str) -> Iterator[bytes]:
        """Yield packed token ids for each chunk of text. An exact match of a special token is encoded as that token."""
        for index, segment in enumerate(self._special_pattern.split(text)):
            if index % 2:
                yield self._special[segment]
                continue
            for chunk in iter_text_chunks(segment):
                yield b"".join(map(self.__getitem__, self._splitter.words(chunk)))

    def encode(self, text: str) -> np.ndarray:
        """Return all token ids for ``text``."""
        return np.frombuffer(b"".join(self.stream(text)), np.int32)


class Decoder:
    """An incremental decoder from token ids to text that accepts any number of ids per call.

    A token can end in the middle of a UTF-8 character, so the decoder buffers up to three bytes and tracks whether
    it has seen a token yet. Invalid byte sequences become U+FFFD, and unknown ids are skipped.

    If the tokenizer file specifies no decoder, the output is the raw token strings joined by spaces. With
    ``readable``, those tokens are mapped back to bytes instead, and end-of-word suffixes become spaces.
    """

    def __init__(self, config: dict, readable: bool = False):
        model = config["model"]
        decoder = config["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {decoder}")
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        word_suffix = model.get("end_of_word_suffix")

        def token_to_bytes(token: str) -> bytes:
            if not (decoder or readable):
                return token.encode()
            if word_suffix and token.endswith(word_suffix):
                token = token.removesuffix(word_suffix) + " "
            return token.translate(char_to_byte).encode("latin-1")

        self._spellings = {
            token_id: token_to_bytes(token)
            for token, token_id in model["vocab"].items()
        }
        self._spellings.update(
            (token["id"], token["content"].encode()) for token in config["added_tokens"]
        )
        self._separator = b"" if decoder or readable else b" "
        self._pending, self._started = b"", False

    def feed(self, ids: Iterable[int]) -> str:
        """Decode ``ids`` and return the complete characters, buffering any trailing partial character."""
        data = self._separator.join(filter(None, map(self._spellings.get, ids)))
        if not data:
            return ""
        if self._started:
            data = self._pending + self._separator + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._pending, self._started = data[consumed:], True
        return text

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for the next text."""
        remaining, self._pending, self._started = self._pending, b"", False
        return remaining.decode(errors="replace")
