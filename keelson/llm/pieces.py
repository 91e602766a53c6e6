"""Encoding with a SentencePiece BPE model by a table of last tokens.

Merging pairs in order of score gives every prefix of a text one last token, and a token can follow
another only if merging both texts together leaves them as they are. So the tokens that end at each
character are found by one pass of an automaton over the vocabulary, the one that is compatible
with the last token before it is stored, and the ids are read from the end backwards. No heap of
merges is needed, and the work is linear in the text.

Whether two tokens are compatible is read off how each of them is merged: the parts that stand at
their border at any one time must not make a pair that would be merged earlier.

No piece holds a space after another sign, so words are encoded on their own and kept in a table.

Defined results for odd input: a null or empty text has the end id only. Signs that are not in the
vocabulary become byte tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
WORD = re.compile(" *[^ ]+| +")
NORMAL, BYTE = 1, 6
Edge = tuple[tuple[str, float], ...]


@dataclass(frozen=True)
class PieceModel:
    """A model file's vocabulary, and how each piece is merged.

    ``last_parts`` lists, for each piece that can come about, the parts that stand at its right end
    while it is being merged, with the rank of the merge that ends each; ``first_parts`` the same
    for its left end.
    """

    serialized: bytes
    ids: dict[str, int]
    ranks: dict[str, float]
    last_parts: dict[str, Edge]
    first_parts: dict[str, Edge]
    byte_ids: tuple[int, ...]
    prefix: str
    end_id: int

    @staticmethod
    def load(path: str) -> PieceModel:
        serialized = Path(path).read_bytes()
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        normal = model.normalizer_spec
        pieces = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if model.trainer_spec.model_type != 2 or normal.precompiled_charsmap or normal.remove_extra_whitespaces:
            raise ValueError("only BPE models that leave the text as it is are supported")
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces must not reach across words")
        ranks = {p: -score for p, (_, score) in pieces.items() if len(p) > 1}
        last: dict[str, Edge] = {}
        first: dict[str, Edge] = {}
        for piece in sorted(pieces, key=len):
            halves = _last_merge(piece, ranks)
            if halves == ():
                last[piece] = first[piece] = ((piece, inf),)
            elif halves and halves[0] in last and halves[1] in last:
                left, right = halves
                rank = ranks[piece]
                last[piece] = (*((p, min(r, rank)) for p, r in last[right]), (piece, inf))
                first[piece] = (*((p, min(r, rank)) for p, r in first[left]), (piece, inf))
        by_byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        prefix = " " if normal.add_dummy_prefix else ""
        ids = {p: i for p, (i, _) in pieces.items()}
        end_id = next(i for i, p in enumerate(model.pieces) if p.piece == (model.trainer_spec.eos_piece or "</s>"))
        return PieceModel(serialized, ids, ranks, last, first, tuple(by_byte[b] for b in range(256)), prefix, end_id)

    def compatible(self, before: str, after: str) -> bool:
        """Whether ``after`` can directly follow ``before``."""
        left = self.last_parts.get(before) or ((before, inf),)
        right = self.first_parts.get(after) or ((after, inf),)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            # Of equal ranks the leftmost pair is merged first: pairs inside ``before`` win, those inside ``after`` lose.
            rank = self.ranks.get(a + b, inf)
            if rank < a_ends and rank <= b_ends and rank < inf:
                return False
            if a_ends == b_ends == inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encoder(self, most_words: int = 1_000_000) -> Callable[[str], np.ndarray]:
        """A function from text to ids, without the end id. It starts its table of words anew beyond ``most_words``."""
        automaton = ahocorasick.Automaton()
        for piece in self.last_parts:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        tested: dict[tuple[str, str], bool] = {}
        known: dict[str, bytes] = {}

        def encode_word(word: str) -> bytes:
            tokens: list[str] = [""] * len(word)  # the last token of each prefix
            for end, piece in automaton.iter(word):
                if tokens[end]:
                    continue
                start = end - len(piece)
                if start >= 0:
                    before = tokens[start] or word[start]
                    fits = tested.get((before, piece))
                    if fits is None:
                        fits = tested[before, piece] = self.compatible(before, piece)
                    if not fits:
                        continue
                tokens[end] = piece
            ids: list[int] = []
            end = len(word) - 1
            while end >= 0:
                if piece := tokens[end]:
                    ids.append(self.ids[piece])
                    end -= len(piece)
                else:
                    ids += [self.byte_ids[b] for b in reversed(word[end].encode("utf-8", "replace"))]
                    end -= 1
            return np.array(ids[::-1], "<i4").tobytes()

        def encode(text: str) -> np.ndarray:
            if len(known) > most_words:
                known.clear()
                tested.clear()
            words = WORD.findall((self.prefix + text if text else text).replace(SPACE, " "))
            for word in words:
                if word not in known:
                    known[word] = encode_word(word.replace(" ", SPACE))
            return np.frombuffer(b"".join([known[word] for word in words]), "<i4")

        return encode


def _last_merge(piece: str, ranks: dict[str, float]) -> tuple[str, ...] | None:
    """The two parts that are merged last when ``piece`` stands alone; none if it doesn't come about."""
    parts = list(piece)
    while len(parts) > 2:
        pairs = [ranks.get(a + b, inf) for a, b in zip(parts, parts[1:], strict=False)]
        if (best := min(pairs)) == inf:
            return None
        at = pairs.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return tuple(parts) if len(parts) == 2 else ()


def encoded_column(text: Column, model: PieceModel) -> Column:
    """For each text its ``ids``, with the end id, and the text ``decoded`` from them."""

    @F.arrow_udf("ids array<int>, decoded string")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = model.encoder()
        decode = sentencepiece.SentencePieceProcessor(model_proto=model.serialized).decode
        for texts in batches:
            ids = [np.append(encode(t.as_py() or ""), np.int32(model.end_id)) for t in texts]
            ends = np.cumsum([0, *map(len, ids)])
            flat = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids or [np.array([], np.int32)]), pa.int32()))
            yield pa.StructArray.from_arrays([flat, pa.array([decode(i.tolist()) for i in ids], pa.string())], ["ids", "decoded"])

    return of_texts(text)
