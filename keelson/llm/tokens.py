"""Encoding whole texts with public tokenizers, many short pieces at a time.

A vocabulary file is read once on the driver and sent with the tasks, so it can lie anywhere.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from keelson.llm.rows import ranges

BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLAIN_WORD = "^[!-~\u00a1-\u00ac\u00ae-\u012f\u0131-\u024f]*$"  # without what turns into two signs in lower case
WORD_END = "\0"


def _byte_of_sign() -> dict[str, int]:
    """The printable sign that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary whose ids are merge ranks, from a tokenizers JSON file.

    Gives the ids that the tokenizers library gives, in about a fifth of its time.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = _byte_of_sign()
        vocabulary = {k: v for k, v in spec["model"]["vocab"].items() if k not in special}
        self.ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()}
        self.special = special

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from text to ids; strings of special tokens in a text become those tokens."""
        coder = tiktoken.Encoding("byte-level", pat_str=BYTE_PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)
        return lambda text: np.array(coder.encode(text, allowed_special="all"), np.uint32)

    def lengths(self) -> np.ndarray:
        """How many bytes each id stands for."""
        sizes = {i: len(t) for t, i in self.ranks.items()} | {i: len(t.encode()) for t, i in self.special.items()}
        out = np.zeros(max(sizes) + 1, np.int64)
        out[list(sizes)] = list(sizes.values())
        return out


class WordTokens:
    """A byte-level vocabulary of lower-case words with word ends, from a tokenizers JSON file, that drops white space.

    Its ids follow the order of its merges, and no token reaches across white space. So each different
    word of many texts is encoded once, all of them together. Words of Latin letters, digits and signs
    are only lower-cased and cut by the file's own pattern; all other words go through the library's
    whole chain of steps, which is slow on single words.
    """

    def __init__(self, path: str):
        self.spec = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self.spec)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        byte_of = _byte_of_sign() | {WORD_END: 0}  # no plain word holds a zero byte
        vocabulary = {t.replace("</w>", WORD_END): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()}

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from text to ids."""
        encode = self.batch_encoder()
        return lambda text: encode(pa.array([text], pa.string()))[0]

    def batch_encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """A function from texts to the ids of all, one text after the other, and where each text's ids end."""
        coder = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=self.ranks, special_tokens={})
        mark_parts = partial(regex.compile(self.pattern).sub, r"\g<0>" + WORD_END)
        library = cache(lambda: Tokenizer.from_str(self.spec))

        def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Ids, and where those of each word begin and how many they are."""
            plain = pc.match_substring_regex(words, PLAIN_WORD)
            for token in self.special:
                plain = pc.and_not(plain, pc.match_substring(words, token))
            letters = pc.and_(plain, pc.utf8_is_alpha(words))
            kinds = [letters, pc.and_not(plain, letters), pc.invert(plain)]
            lines = _joined(words.filter(kinds[0]), WORD_END + "\n").lower() + mark_parts(_joined(words.filter(kinds[1]), "\n").lower())
            ids = coder.encode_to_numpy(lines, disallowed_special=())
            ends = np.flatnonzero(ids == self.ranks[b"\n"])
            others = [library().encode(w, add_special_tokens=False).ids for w in words.filter(kinds[2]).to_pylist()]
            sizes, first = np.empty((2, len(words)), np.int64)
            order = np.concatenate([np.flatnonzero(k.to_numpy(zero_copy_only=False)) for k in kinds])
            counts = np.array([len(o) for o in others], np.int64)
            sizes[order] = np.concatenate([np.diff(ends, prepend=-1) - 1, counts])
            first[order] = np.concatenate([ends, len(ids) + np.cumsum(counts)]) - sizes[order]
            return np.concatenate([ids, *(np.array(o, np.uint32) for o in others)]), first, sizes

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
            words = split.flatten().dictionary_encode()
            ids, first, sizes = encode_words(words.dictionary)
            word = words.indices.to_numpy()
            own = sizes[word]
            ends = np.concatenate([[0], np.cumsum(own)])
            return ids[ranges(first[word], own)], ends[np.cumsum(split.value_lengths().to_numpy())]

        return encode


def _joined(words: pa.Array, end: str) -> str:
    """All words, each followed by ``end``."""
    lists = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pc.binary_join(lists, end)[0].as_py() + end if len(words) else ""
