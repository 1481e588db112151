"""A byte-level BPE tokenizer taken apart: its split into words, its merges, and its pieces."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Byte-level vocabularies write these bytes as themselves, and the others from U+0100 upwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + n for n, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
_BYTE_ALPHABET = "".join(
    chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)
)


def is_plain_byte_level(source: str) -> bool:
    """Whether the JSON describes a byte-level BPE that encodes each word by itself, unchanged."""
    config = json.loads(source)
    splitter = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and not config.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            token[option]
            for token in config.get("added_tokens", [])
            for option in ("single_word", "lstrip", "rstrip")
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE, held as the JSON of the tokenizers library so that tasks can load it."""

    source: str

    def __post_init__(self) -> None:
        if not is_plain_byte_level(self.source):
            raise ValueError(
                "Expected a byte-level BPE without normalizer or prefix space"
            )

    def split(self, text: Column) -> Column:
        """The words of a non-null text. No merge crosses them; an added token is one word."""
        words = F.regexp_extract_all(text, F.lit(_word_pattern()), 0)
        added = "|".join(
            map(re.escape, sorted(self._added_ids(), key=len, reverse=True))
        )
        if not added:
            return words
        # Added tokens are found first, and each stretch between them is split by itself.
        stretches = F.regexp_extract_all(
            text, F.lit(rf"(?s){added}|.+?(?={added}|\z)"), 0
        )
        pattern = F.lit(rf"\A(?:{added})\z|{_word_pattern()}")
        around = F.flatten(
            F.transform(stretches, lambda s: F.regexp_extract_all(s, pattern, 0))
        )
        return F.when(text.rlike(added), around).otherwise(words)

    def word_encoder(self) -> Callable[[bytes], list[int]]:
        """Load the merges, as a function from the UTF-8 of one word to its ids."""
        merge = Tokenizer.from_str(self.source).model.tokenize
        added = {
            content.encode(): [number] for content, number in self._added_ids().items()
        }

        def encode(word: bytes) -> list[int]:
            return added.get(word) or [
                token.id
                for token in merge(word.decode("latin-1").translate(_BYTE_ALPHABET))
            ]

        return encode

    def pieces(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        byte_of = {symbol: byte for byte, symbol in enumerate(_BYTE_ALPHABET)}
        tokens = json.loads(self.source)["model"]["vocab"] | self._added_ids()
        return {
            number: (
                bytes(map(byte_of.get, token))
                if byte_of.keys() >= {*token}
                else token.encode()
            )
            for token, number in tokens.items()
        }

    def _added_ids(self) -> dict[str, int]:
        added = json.loads(self.source).get("added_tokens", [])
        return {token["content"]: token["id"] for token in added}


def _word_pattern() -> str:
    """The byte-level split as a Java pattern.

    The JVM may know an older Unicode than the tokenizer does. For the characters that it takes to
    be unassigned, the tokenizer's own classes decide.
    """
    runs = _character_class_runs()
    letter, number = (
        rf"\p{{{name}}}[\p{{Cn}}&&[{_matching_class_ranges(example, runs)}]]"
        for name, example in (("L", "a"), ("N", "1"))
    )
    space = r"\p{IsWhite_Space}"
    return (
        rf" ?[{letter}]++|'(?:s|t|re|ve|m|ll|d)| ?[^{space}{letter}{number}]++| ?[{number}]++"
        rf"|{space}+(?![^{space}])|{space}+"
    )


def _character_class_runs() -> list[str]:
    """The characters of the first four planes beyond ASCII, cut where the tokenizer cuts them."""
    characters = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x40000)]))
    words = ByteLevel(add_prefix_space=False).pre_tokenize_str(characters)
    return [characters[start:end] for _, (start, end) in words]


def _matching_class_ranges(example: str, runs: list[str]) -> str:
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    alike = (run for run in runs if len(split(example + run[0])) == 1)
    return "".join(rf"\x{{{ord(run[0]):x}}}-\x{{{ord(run[-1]):x}}}" for run in alike)
