"""Token ids of whole texts, looking each distinct word up once."""

from __future__ import annotations

import json
import unicodedata
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

# Words whose ids a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 400_000


class WordTokenizer:
    """Ids as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them, as 32-bit integers.

    A tokenizer that lower-cases, drops white space and encodes each word by
    itself gives a word the same ids everywhere, so they are kept.  For any other
    tokenizer, and for texts that spell out a special token, the whole text is encoded.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        self.special = [t["content"] for t in parts["added_tokens"]]
        steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        by_word = (
            steps == ["NFC", "Replace", "Lowercase"]
            and [s.get("type") for s in splits] == ["Split", "ByteLevel"]
            and splits[0]["behavior"] == "Removed"
            and splits[0]["invert"]
            and not splits[1]["add_prefix_space"]
            and not splits[1]["use_regex"]
        )
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"]) if by_word else None
        self.bytes_as_chars = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        spelled = word if word.isascii() and word.isalnum() else self.bytes_as_chars.pre_tokenize_str(word)[0][0]
        return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The ids of ``text``, little-endian."""
        if self.pattern is None or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        # Character by character, a final capital sigma becomes the ordinary small one.
        plain = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        words = self.pattern.findall(plain.lower())
        known = self.known
        missing = [w for w in set(words) if w not in known]
        if len(known) + len(missing) > REMEMBERED_WORDS:
            known.clear()
            missing = set(words)
        for w in missing:
            known[w] = self._word(w)
        return b"".join(map(known.__getitem__, words))


def token_ids(tokenizer: WordTokenizer, texts: list[str], end_id: int) -> list[np.ndarray]:
    """The ids of each text, followed by ``end_id``."""
    end = np.array([end_id], dtype="<u4").tobytes()
    return [np.frombuffer(b"".join(chain([tokenizer.ids(t)], [end])), dtype="<u4") for t in texts]
