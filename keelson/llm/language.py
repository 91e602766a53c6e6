"""Language identification by averaged subword embeddings.

A text is the average of embeddings of its letter n-grams, hashed into a fixed number of buckets,
followed by a linear softmax. Both layers are trained by stochastic gradient descent in numpy on a
bounded sample of labelled rows. As averaging and the output layer are linear, the trained model is
one table of class scores per bucket, small enough to travel with every task.

The softmax is calibrated on held-back sample rows by a temperature. It always prefers some learned
language, so texts in others are told by their letters: the model also knows which four-letter
sequences occur in several sample texts of any language, and a text with too few of them is rejected.
How few is set by the held-back rows, as is the score below which a text is no better than a blind guess.

Defined results for odd input: a null text, or one without any letter, is ``und`` with score 0 and
is rejected. If no row has a label, every text is. Rows with a null label are never trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import column

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = re.compile(r"[\W\d_]+")
SIZES = (1, 2, 3, 4)
BLOCK = 1 << 18  # characters whose n-grams are held at once
N_KNOWN = 1 << 18  # buckets for the longest n-grams that count as known


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` has a row per bucket and a column per language; ``known`` marks the longest n-grams seen in training."""

    languages: tuple[str, ...]
    scores: np.ndarray
    temperature: float
    least_score: float
    known: np.ndarray
    least_known: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated score, and whether the prediction is good enough to keep."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        total, n, seen, longest = np.zeros(len(self.languages)), 0, 0, 0
        for size, grams in _grams(text):
            total += self.scores[grams % np.uint32(len(self.scores))].sum(axis=0, dtype=np.float64)
            n += len(grams)
            if size == max(SIZES):
                seen += int(np.count_nonzero(self.known[grams % np.uint32(N_KNOWN)]))
                longest += len(grams)
        shares = _softmax(total[None] / n / self.temperature)[0]
        best = int(shares.argmax())
        accepted = shares[best] >= self.least_score and _known_share(seen, longest) >= self.least_known
        return self.languages[best], float(shares[best]), bool(accepted)


def _known_share(seen: int, n: int) -> float:
    """The share of known n-grams, close to 1 for texts too short to tell."""
    return (seen + 64) / (n + 64)


def _grams(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Sizes and hashes of all n-grams of the text; words are set apart by one space, other signs count as space."""
    codes = np.frombuffer(f" {NOT_LETTERS.sub(' ', text.lower()).strip()} ".encode("utf-32-le", "replace"), np.uint32)
    longest = max(SIZES)
    for at in range(0, len(codes), BLOCK):
        part = codes[at : at + BLOCK + longest - 1]
        grams = np.zeros(len(part), np.uint32)
        for size in range(1, longest + 1):
            grams = (grams[: len(part) - size + 1] * np.uint32(0x01000193)) ^ part[size - 1 :] * np.uint32(0x9E3779B1)
            if size in SIZES:
                yield size, grams[:BLOCK] ^ grams[:BLOCK] >> np.uint32(15)
            if len(grams) < 2:
                break


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(
    texts: list[str], labels: list[str], n_buckets: int = 1 << 15, width: int = 16, epochs: int = 8, rate: float = 0.5, seed: int = 7
) -> LanguageModel:
    """Train on (text, label) pairs; every tenth pair is held back to calibrate."""
    pairs = [(t, y) for t, y in zip(texts, labels, strict=True) if t and y is not None and LETTER.search(t)]
    languages = tuple(sorted({y for _, y in pairs}))
    if not languages:
        return LanguageModel((), np.zeros((n_buckets, 0), np.float32), 1.0, 1.0, np.zeros(N_KNOWN, bool), 1.0)
    rng = np.random.default_rng(seed)
    features, longest = [], []
    for text, _ in pairs:
        grams = list(_grams(text))
        counts = sum(np.bincount(g % np.uint32(n_buckets), minlength=n_buckets) for _, g in grams)
        used = np.flatnonzero(counts)
        features.append((used, (counts[used] / counts.sum()).astype(np.float32)))
        own = [g % np.uint32(N_KNOWN) for size, g in grams if size == max(SIZES)]
        longest.append(np.unique(np.concatenate(own or [np.zeros(0, np.uint32)]), return_counts=True))
    wanted = np.array([languages.index(y) for _, y in pairs])
    order = rng.permutation(len(pairs))
    held, train = (order[::10], np.delete(order, np.s_[::10])) if len(pairs) >= 100 else (order, order)
    embeddings = rng.normal(0, 0.1, (n_buckets, width)).astype(np.float32)
    out = np.zeros((width, len(languages)), np.float32)
    # Averages of many n-grams are small, so the embeddings take larger steps than the output layer.
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            used, share = features[i]
            mean = share @ embeddings[used]
            error = _softmax((mean @ out)[None])[0]
            error[wanted[i]] -= 1
            back = out @ error
            out -= step * np.outer(mean, error)
            embeddings[used] -= 50 * step * share[:, None] * back
    scores = embeddings @ out
    logits = np.stack([share @ scores[used] for used, share in (features[i] for i in held)])
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), wanted[held]] + 1e-12).mean())
    shares = _softmax(logits / temperature)
    right = shares.argmax(axis=1) == wanted[held]
    # Mixed or repetitive texts may score low and still be fine; only those near a blind guess are rejected.
    least = min(0.5, 1.5 / len(languages))
    if right.any():
        least = min(least, 0.9 * float(np.quantile(shares.max(axis=1)[right], 0.001)))
    # Names, codes and quotations in other languages stand in single texts, so those do not count.
    known = np.zeros(N_KNOWN, bool)
    for language in range(len(languages)):
        own = [longest[i][0] for i in train if wanted[i] == language]
        if own:
            known |= np.bincount(np.concatenate(own), minlength=N_KNOWN) >= min(len(own), max(2, 0.003 * len(own)))
    held_shares = [_known_share(int(n[known[g]].sum()), int(n.sum())) for g, n in (longest[i] for i in held)]
    least_known = 0.8 * float(np.quantile(held_shares, 0.05))
    return LanguageModel(languages, scores.astype(np.float32), float(temperature), least, known, least_known)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", rows_per_language: int = 1000) -> LanguageModel:
    """Fit on about ``rows_per_language`` rows of each label, chosen by a hash of their id.

    That bound is the only thing that is sampled: at most twice as many rows reach the driver.
    """
    labelled = docs.select(column(id_col).alias("id"), column(text_col).alias("text"), column(label_col).alias("label"))
    labelled = labelled.where("text is not null and label is not null")
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return fit([], [])
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = labelled.where(draw < share[F.col("label")]).orderBy(draw, "label").limit(2 * rows_per_language * len(counts))
    rows = chosen.select("text", "label").collect()
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def language_column(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` and ``accepted`` for each text."""

    @F.arrow_udf("lang string, score double, accepted boolean")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
        for texts in batches:
            found = [model.predict(t.as_py()) for t in texts]
            yield pa.array([{"lang": a, "score": b, "accepted": c} for a, b, c in found], kind)

    return of_texts.asNondeterministic()(text)  # keeps filters on the result from running it twice


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows whose language the model recognises, unchanged."""
    rows = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), language_column(column(text_col).cast("string"), model).alias("found"))
    return rows.where("found.accepted").select("row.*")
