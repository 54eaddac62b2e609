"""Token ids of whole texts, through the public ``tokenizers`` library.

The vocabulary is a BPE with word ends that drops white space, so a text's
ids are the ids of its white-space separated words one after another.  Each
Python worker therefore encodes a word once and keeps its ids in a bounded
cache; the ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import os
import string
import struct

import numpy as np

END_ID = 1
VOCABULARY = "word_bpe_49k.json"
CACHE_WORDS = 1_000_000

# The vocabulary spells each byte as one printable character: Latin-1's visible ones stand for
# themselves, the other bytes take the code points from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLING = {b: chr(b) for b in _VISIBLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in set(_VISIBLE))
}

_PUNCTUATION = string.punctuation.encode()
_TEXTS = 8  # split at a time, so that their words stay in the processor's cache
_PACK = [struct.Struct(f"<{n}I").pack for n in range(16)]

_ENCODERS: dict[str, WordEncoder] = {}


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the vocabulary file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids, word by word."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Encode words that the cache lacks.

        Words come split at white space, which the vocabulary drops; ASCII
        punctuation behind a Latin-1 letter or a digit is a token run of its
        own, so only the stem is encoded afresh.
        """
        known, tails, fresh = self.ids, {}, []
        stems = set()
        for w in words:
            stem = w.rstrip(_PUNCTUATION)
            if stem and len(stem) < len(w) and (stem[-1:].isalnum() or (last := stem.decode()[-1]).isalpha() and last < "\u0100"):
                tails[w] = stem, w[len(stem) :]
                stems.update(tails[w])
            else:
                stems.add(w)
        model = self.tokenizer.model
        for w in stems.difference(known):
            # One run of Latin-1 letters: normalising only lower-cases it, so the BPE can start at once.
            if w.isalpha():
                spelled = w.lower().decode()
            elif not w.isascii() and (text := w.decode()).isalpha() and max(text) < "\u0100":
                spelled = "".join([_SPELLING[b] for b in text.lower().encode()])
            else:
                fresh.append(w)
                continue
            ids = [t.id for t in model.tokenize(spelled)]
            known[w] = _PACK[len(ids)](*ids) if len(ids) < len(_PACK) else struct.pack(f"<{len(ids)}I", *ids)
        for at in range(0, len(fresh), 4096):
            part = fresh[at : at + 4096]
            coded = self.tokenizer.encode([w.decode() for w in part], is_pretokenized=True, add_special_tokens=False)
            flat = np.array(coded.ids, dtype="<u4").tobytes()
            owner = np.array(coded.word_ids, dtype=np.int64)
            ends = (4 * np.searchsorted(owner, np.arange(len(part)), side="right")).tolist()
            start = 0
            for w, end in zip(part, ends):
                known[w] = flat[start:end]
                start = end
        for w, (stem, tail) in tails.items():
            known[w] = known[stem] + known[tail]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text as bytes, without an end id; a null text has none."""
        if len(self.ids) > CACHE_WORDS:
            self.ids.clear()
        out: list[bytes] = []
        for at in range(0, len(texts), _TEXTS):
            split = [(t or b"").split() for t in texts[at : at + _TEXTS]]
            if fresh := set().union(*split).difference(self.ids):
                self._learn(fresh)
            out += [b"".join(map(self.ids.__getitem__, words)) for words in split]
        return out


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
