"""Encoding texts with public tokenizers, each distinct word once per worker."""

from __future__ import annotations

import json
import os
import re

import numpy as np

from quayside.llm.texts import Memo

#: Distinct words a worker remembers; beyond that it starts anew, which changes no result.
MEMORY = 800_000
_loaded: dict = {}


def once(make, *args):
    """`make(*args)`, kept for the next batches of this worker process."""
    key = (make, *args)
    if key not in _loaded:
        _loaded[key] = make(*args)
    return _loaded[key]


class PieceEncoder:
    """A sentencepiece model whose pieces never hold a space marker after another character.

    Such a model cuts a text before every run of spaces, so each marked word is segmented once
    and the ids are joined back in the order of the text.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.separable = not any(re.search("[^▁]▁", p) for p in pieces)
        alone = [self.model.piece_to_id("▁")]  # a space at the end of a text
        self.words = Memo(lambda word: np.array(self.model.encode(word) if word else alone, np.int32), MEMORY // 2)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without start or end ids."""
        if not self.separable:
            return np.array(self.model.encode(text), np.int32)
        if not text:
            return np.empty(0, np.int32)
        words = text.split(" ")
        if "" in words or "▁" in text:  # runs of markers belong to the word they precede
            words = [w[1:] for w in re.findall("▁+[^▁]*", "▁" + text.replace(" ", "▁"))]
        return np.concatenate(list(map(self.words.__getitem__, words)))


class WordEncoder:
    """A byte-pair model with word ends, for a tokenizer that drops white space and lower-cases.

    Words of plain and Latin-1 characters go through a faster merging engine with the same merge
    table; all others, and words that may hold a special token, through the tokenizer itself.
    """

    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
    PLAIN = re.compile(r"[!-;=-~ß-öø-ÿÀ-ÖØ-Þ]+")

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary = model["vocab"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

        def key(token: str) -> bytes:  # the byte 255, which no text holds, marks a word's end
            end = token.endswith("</w>")
            return bytes(byte_of[c] for c in token.removesuffix("</w>")) + b"\xff" * end

        specials = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        merges = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): i for i, m in enumerate(model["merges"])}
        tokens = sorted((i, t) for t, i in vocabulary.items() if t not in specials)
        base = [(i, key(t)) for i, t in tokens if len(t.removesuffix("</w>")) == 1]
        # A token that the merges do not reach from its own bytes never arises; the faster engine
        # must not know it, for it would join any two parts that spell it.
        rest = {"".join(m): i for m, i in merges.items() if self._reached("".join(m), merges)}
        ranks = {bytes([b]): b for b in range(256)}
        for _, k in sorted((len(k), k) for _, k in base if len(k) == 2):
            ranks[k] = len(ranks)
        for token in sorted(rest, key=rest.__getitem__):
            ranks[key(token)] = len(ranks)
        self.ids = {ranks[k]: i.to_bytes(4, "little") for i, token in tokens if (k := key(token)) in ranks}
        self.merge = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.words = Memo(self._encode_word, MEMORY)

    @staticmethod
    def _reached(token: str, merges: dict[tuple[str, str], int]) -> bool:
        """Whether merging the token's own characters, best pair first, ends in the token."""
        end = token.endswith("</w>")
        parts = list(token.removesuffix("</w>"))
        parts[-1] += "</w>" * end
        while len(parts) > 1:
            rank, k = min((merges.get(pair, len(merges)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(merges):
                return False
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return True

    def _encode_word(self, raw: bytes) -> bytes:
        word = raw.decode()
        if self.PLAIN.fullmatch(word):
            word = word.lower()
            parts = [word] if word.isalpha() else self.PARTS.findall(word)
            return b"".join([self.ids[i] for part in parts for i in self.merge(part.encode() + b"\xff")])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, text.encode().split()))


class ByteEncoder:
    """A byte-level byte-pair model whose tokens hold white space only before other characters.

    A text is cut before each run of white space, so each distinct word with the space before it is
    encoded once. Words of plain and Latin characters go through a faster merging engine with the
    same vocabulary; all others, and words that may hold a special token, through the tokenizer itself.
    """

    SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
    WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
    LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
    PLAIN = re.compile(f"[\\n ]*[!-;=-~{LETTERS}]+")
    PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?\d+| ?[^\s\d{LETTERS}]+|\s+(?!\S)|\s+")

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        specials = set(self.tokenizer.get_added_tokens_decoder())
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in self.tokenizer.get_vocab().items() if i not in specials}
        self.merge = tiktoken.Encoding("bytes", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.ids = {i: i.to_bytes(4, "little") for i in ranks.values()}
        self.words = Memo(self._encode_word, MEMORY)

    def _encode_word(self, word: str) -> bytes:
        if self.PLAIN.fullmatch(word):
            return b"".join([self.ids[i] for part in self.PARTS.findall(word) for i in self.merge(part.encode())])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, self.WORDS.findall(text)))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
