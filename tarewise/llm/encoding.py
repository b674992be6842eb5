"""Token ids of whole texts, with the ``tokenizers`` library inside Spark tasks.

Most running words of a corpus repeat, so for vocabularies that drop white
space each distinct chunk of text between blanks is encoded once and its ids are
looked up afterwards. A worker keeps its encoder, and with it the chunks it
knows, for its next tasks. The ids are those of ``Tokenizer.encode`` on the
whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Printable ASCII and Latin letters below U+0250: already composed, without white space.
_PLAIN = re.compile("[!-~¡-¬®-ɏ]+")
# Chunks in the younger half of the cache; about 180 MB a worker in all.
_CACHED_CHUNKS = 600_000


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class _Words(dict):
    """Ids (little-endian 32-bit) of each word the split pattern finds, filled on demand."""

    def __init__(self, model):
        self.model, self.letters = model, _byte_letters()

    def __missing__(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        ids = self[word] = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return ids


class _Chunks(dict):
    """Ids of each chunk between blanks, filled on demand.

    A full cache becomes the older half of a new one, which takes over the chunks
    that are used again. So frequent chunks stay and rare ones go.
    """

    def __init__(self, tokenizer, spec: dict):
        import regex

        self.encode = tokenizer.encode
        self.words = _Words(tokenizer.model)
        self.find = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special) or "(?!)").search
        self.older: dict[str, bytes] = {}

    def trim(self) -> None:
        """Drop the chunks not used for long, once the cache is full."""
        if len(self) > _CACHED_CHUNKS:
            self.older = dict(self)
            self.clear()
            self.words.clear()

    def __missing__(self, chunk: str) -> bytes:
        known = self.older.pop(chunk, None)
        if known is not None:
            ids = known
        elif _PLAIN.fullmatch(chunk) and not self.special(chunk):
            ids = b"".join(map(self.words.__getitem__, self.find(chunk.lower())))
        else:
            ids = array("I", self.encode(chunk, add_special_tokens=False).ids).tobytes()
        self[chunk] = ids
        return ids


def _drops_blanks(spec: dict) -> bool:
    """Whether the vocabulary lower-cases, drops white space and splits by one pattern."""
    steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
    cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        steps == ["NFC", "Replace", "Lowercase"]
        and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
        and cuts[0]["invert"]
        and cuts[0]["behavior"] == "Removed"
        and not cuts[1]["add_prefix_space"]
        and not cuts[1]["use_regex"]
    )


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            written = f.read()
        self.tokenizer = Tokenizer.from_str(written)
        spec = json.loads(written)
        self.chunks = _Chunks(self.tokenizer, spec) if _drops_blanks(spec) else None

    def __call__(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text has none."""
        if self.chunks is None:
            found = self.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
            return [array("I", e.ids).tobytes() for e in found]
        self.chunks.trim()
        ids = self.chunks.__getitem__
        return [b"".join(map(ids, t.replace("\n", " ").split(" "))) if t else b"" for t in texts]


@lru_cache(1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for the vocabulary at ``path``, kept for the next tasks of the same worker."""
    return TextEncoder(path)
