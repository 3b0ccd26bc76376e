"""Byte-level tokenization of many texts with words encoded once.

A byte-level tokenizer that splits by the usual word pattern never joins a space to what
stands before it, so a text may be cut before each space that follows a non-space and its
words encoded on their own.  Frequent words then cost one lookup; a bounded cache holds them.
Texts with a token that was added to the vocabulary, such as an end mark, aren't cut.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

#: Most words that a process keeps the ids of.
CACHED_WORDS = 300_000
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose letter and digit classes are the same in every Unicode version in use.
SETTLED = re.compile(r"[\x20-\x7e\n¡-ɏ]*")
AFTER_TEXT = re.compile(r"(?<=\S) ")


def byte_alphabet() -> dict[int, str]:
    """Printable stand-in of each byte: itself if it prints in Latin-1, else the next of U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ByteTokens:
    """Encodes texts to little-endian 32-bit ids, exactly as the tokenizer file defines."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        setup = json.loads(self.tokenizer.to_str())
        split = setup["pre_tokenizer"] or {}
        self.by_word = setup["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        self.added = [t["content"] for t in setup["added_tokens"]]
        self.alphabet = byte_alphabet()
        #: Ids of a space and the word, and of parts inside words.
        self.known: dict[str, bytes] = {}
        self.inner: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _part(self, part: str) -> bytes:
        spelled = part.encode().decode("latin-1").translate(self.alphabet)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def _keep(self, word: str, ids: bytes) -> bytes:
        """Remember the ids of a space and ``word``, unless a following space could change them."""
        if len(self.known) < CACHED_WORDS and word and not word[-1].isspace():
            self.known[word] = ids
        return ids

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it; the words hold no space themselves."""
        text = " " + " ".join(words)
        if not SETTLED.fullmatch(text):
            return [self._keep(w, self.whole(" " + w)) for w in words]
        out = []
        for part in WORDS.findall(text):
            if part[0] == " ":
                out.append(self.known.get(part[1:]) or self._keep(part[1:], self._part(part)))
            else:
                ids = self.inner.get(part) or self._part(part)
                if len(self.inner) < CACHED_WORDS // 10:
                    self.inner[part] = ids
                out[-1] += ids
        for word, ids in zip(words, out, strict=True):
            self._keep(word, ids)
        return out

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(t in text for t in self.added):
            return self.whole(text)
        first, *words = text.split(" ")
        ids = [*map(self.known.get, words)]
        missing = [i for i, x in enumerate(ids) if x is None]
        if not first or first[-1].isspace() or any(not words[i] or words[i][-1].isspace() for i in missing):
            # A space after another space belongs with it, so such texts are cut elsewhere.
            first, *words = AFTER_TEXT.split(text)
            ids = [self.known.get(w) or self.whole(" " + w) for w in words]
        elif missing:
            for i, got in zip(missing, self._words([words[i] for i in missing]), strict=True):
                ids[i] = got
        return b"".join([self.whole(first) if first else b"", *ids])


_loaded: dict[str, ByteTokens] = {}


def byte_tokens(path: str) -> ByteTokens:
    """The tokenizer of ``path``, loaded once per process."""
    if path not in _loaded:
        _loaded[path] = ByteTokens(path)
    return _loaded[path]
