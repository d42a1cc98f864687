"""Encode text with public tokenizer files, fast enough for whole corpora.

Words repeat, so a worker keeps the ids of the words it has met. Both kinds
of vocabulary used here never let a token reach from a word over the
following whitespace, so a text's ids are the joined ids of its words, each
taken with the whitespace before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from threading import Lock, Timer

import numpy as np

#: Unicode's White_Space characters, on which the tokenizers' own patterns split.
_SPACE = "\t-\r \x85\xa0  -     　"
_TWO_SPACES = re.compile(f"[{_SPACE}][{_SPACE}]")
_SPACED_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Latin letters, whose lower case does not depend on their neighbours, and the punctuation after them.
_PLAIN_WORD = re.compile(r"[ \n]*([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: A worker forgets words that did not come up while it met this many others, and at once those of more characters.
REMEMBERED_WORDS, _LONGEST = 600_000, 64
#: An idle worker forgets all words after so many seconds, as it may stay alive beside whatever runs next.
_IDLE_SECONDS = 5.0
#: New words are encoded this many at a time, with this special token between them.
_JOINED = 100
_BETWEEN = "<|endoftext|>"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def cut_words(text: str) -> list[str]:
    """Keys of the text's words, each word taken with the whitespace before it.

    A word after one space or one newline, the usual case, is cut by plain
    string functions and has itself as its key, without the space. Any other
    word's key is a space and then the literal word.
    """
    if _TWO_SPACES.search(text):
        return [" " + word for word in _SPACED_WORD.findall(text)]
    keys = text.replace("\n", " \n").split(" ")
    if keys[0]:
        keys[0] = " " + keys[0]
        return keys
    return keys[1:]


def literal(key: str) -> str:
    """The word, with its whitespace, that a key stands for."""
    return key[1:] if key[:1] == " " else key if key[:1] == "\n" else " " + key


class WordMemory:
    """What a worker has learned of recently met words; subclasses say how to learn new ones into ``recent``."""

    def __init__(self):
        self.recent: dict = {}
        self.older: dict = {}
        self._in_use = Lock()
        self._when_idle = Timer(_IDLE_SECONDS, self.forget)

    def forget(self) -> None:
        with self._in_use:
            self.recent, self.older = {}, {}

    def look_up(self, texts: Iterable[str]) -> list[list]:
        """For each text, what is known of each of its words."""
        self._when_idle.cancel()
        with self._in_use:
            found = self._look_up(texts)
        self._when_idle = Timer(_IDLE_SECONDS, self.forget)
        self._when_idle.daemon = True
        self._when_idle.start()
        return found

    def _look_up(self, texts: Iterable[str]) -> list[list]:
        cut = [cut_words(t) for t in texts]
        if len(self.recent) > REMEMBERED_WORDS:
            self.older, self.recent = self.recent, {}
        wanted = set(chain.from_iterable(cut)).difference(self.recent)
        again = {key for key in wanted if key in self.older}
        self.recent.update((key, self.older[key]) for key in again)
        self._learn(list(wanted - again))
        found = [list(map(self.recent.__getitem__, keys)) for keys in cut]
        for key in wanted:
            if len(key) > _LONGEST:
                del self.recent[key]
        return found

    def _learn(self, keys: list[str]) -> None:
        raise NotImplementedError


class WordEncoder(WordMemory):
    """Whole-text encoding with a remembered id string (little-endian 32-bit) per word."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.between = self.tokenizer.token_to_id(_BETWEEN)
        self.ends_word = self._word_ends()

    def _word_ends(self) -> np.ndarray | None:
        """For each id whether it ends a word, if the vocabulary marks that and ignores case and whitespace; else None."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        written, plain = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("\n Ab,", "ab ,"))
        if not suffix or written != plain:
            return None
        vocabulary = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return ends

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Each text's ids as packed little-endian unsigned 32-bit numbers."""
        return [b"".join(ids) for ids in self.look_up(texts)]

    def _learn_plain(self, keys: list[str]) -> list[str]:
        """Learn plain words from their small letters and their punctuation, which many words share; returns the other keys."""
        words = [word for word in map(_PLAIN_WORD.fullmatch, keys) if word]
        letters, marks = [word[1].lower() for word in words], [word[2] for word in words]
        parts = {part: self.recent.get(part) for part in {*letters, *marks}} | {"": b""}
        new = [part for part, ids in parts.items() if ids is None]
        groups = [new[i : i + _JOINED] for i in range(0, len(new), _JOINED)]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(list(map(" ".join, groups)), add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4")
            packed, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            parts.update(zip(group, [packed[i:j] for i, j in zip([0, *ends], ends)], strict=True))
        plain = {word[0]: parts[a] + parts[b] for word, a, b in zip(words, letters, marks)}
        self.recent.update(plain)
        return [key for key in keys if key not in plain]

    def _learn(self, keys: list[str]) -> None:
        """Encode new words, many in one call, told apart by a special token between them."""
        if self.ends_word is not None:
            keys = self._learn_plain(keys)
        if self.between is None:
            groups = [[key] for key in keys]
        else:
            odd = [key for key in keys if _BETWEEN in key]
            usual = [key for key in keys if _BETWEEN not in key] if odd else keys
            groups = [[key] for key in odd] + [usual[i : i + _JOINED] for i in range(0, len(usual), _JOINED)]
        texts = [_BETWEEN.join(map(literal, group)) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, dtype="<u4")
            packed = ids.tobytes()
            if len(group) == 1:
                self.recent[group[0]] = packed
                continue
            ends = (4 * np.flatnonzero(ids == self.between)).tolist()
            starts = [0, *(end + 4 for end in ends)]
            self.recent.update(zip(group, [packed[i:j] for i, j in zip(starts, [*ends, len(packed)])]))


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file, which every node must be able to read."""
    return WordEncoder(path)


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
