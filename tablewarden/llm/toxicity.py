"""Score texts for toxicity with a subsequence-kernel support vector machine.

Words are compared by the letter triples that they have in common, in order but with
gaps allowed, each worth less the longer it stretches. So an insult keeps most of its
likeness when letters are inserted, replaced or spelled with digits. The machine works in
the space spanned by landmark words (the Nyström method), which makes a word's margin one
weighted sum over its triples.

Labels mark documents while an insult is a word in one sentence, so training looks for it:
each toxic document's most suspicious words are taken as examples, against the words of
clean documents, and chosen again with the machine just learned. A text is scored by its
three worst words and its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.language import held_out
from tablewarden.sources.tables import table_path

LETTERS = 32
#: Offsets of a triple's second and third letter, and what a longer one is worth.
REACH = [(a, b) for b in range(2, 6) for a in range(1, b)]
DECAY = 0.7
LANDMARKS = 200
WITNESSES = 3
#: Words of clean documents to learn from, the most frequent half of them always.
SAFE_WORDS = 12_000
ROUNDS = 3
#: Labelled documents of each kind to learn from, about.
SAMPLE = 1_500
THRESHOLD = 0.7
#: So many words' margins are remembered by a task, and then forgotten at once.
REMEMBERED = 400_000

#: Accents are ignored, and digits and signs read as the letters they stand for.
SAME = str.maketrans("àáâãäåçèéêëìíîïñòóôõöùúûüýÿß0134578$@!|", "aaaaaaceeeeiiiinooooouuuuyysoieastbsaii")
SPELLED = re.compile(r"(?<!\w)\w(?:[ ._*-]\w(?!\w)){3,}")
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?[]^_`{}~«»“”…"


def words(text: str | None) -> set[str]:
    """The distinct words of a text, with words spelled letter by letter put together."""
    text = (text or "").lower()
    found = {w.strip(EDGES) for w in text.split()}
    found.update(re.sub(r"[ ._*-]", "", m[0]) for m in SPELLED.finditer(text))
    found.discard("")
    return found


def letter_codes(batch: list[str]) -> np.ndarray:
    """Words as rows of numbers: 1 to 26 for letters, 27 around the word, 0 for anything else."""
    longest = max(map(len, batch)) + 2
    flat = "".join(f"{{{w.translate(SAME)}{{".ljust(longest, "\0") for w in batch)
    codes = np.frombuffer(flat.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int32) - 96
    return np.where((codes < 1) | (codes > 27), 0, codes).reshape(len(batch), longest)


def triples(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the letter triples of each row, and their values; 0 where there is none."""
    wide = np.pad(codes, ((0, 0), (0, 6)))
    n = codes.shape[1]
    found = [(codes * LETTERS + wide[:, a:a + n]) * LETTERS + wide[:, b:b + n]
             for a, b in REACH]
    value = [np.where((codes > 0) & (wide[:, a:a + n] > 0) & (wide[:, b:b + n] > 0), DECAY ** (b - 2), 0)
             for a, b in REACH]
    return np.concatenate(found, axis=1), np.concatenate(value, axis=1).astype(np.float32)


def dense(batch: list[str]) -> np.ndarray:
    """Unit vectors of the words' triples."""
    out = np.zeros((len(batch), LETTERS**3), dtype=np.float32)
    at, value = triples(letter_codes(batch))
    np.add.at(out, (np.arange(len(batch))[:, None], at), value)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def margins(batch: list[str], weights: np.ndarray) -> np.ndarray:
    """How far each word lies on the toxic side, in short pieces to bound the memory."""
    out = np.empty(len(batch), dtype=np.float32)
    order = sorted(range(len(batch)), key=lambda i: len(batch[i]))
    start = 0
    while start < len(order):
        size = max(1, 200_000 // (len(batch[order[min(start + 2_000, len(order)) - 1]]) + 2) // len(REACH))
        some = order[start:start + size]
        at, value = triples(letter_codes([batch[i] for i in some]))
        # repeated triples add up before they are squared
        by = np.argsort(at, axis=1)
        number, held = np.take_along_axis(at, by, 1), np.take_along_axis(value, by, 1)
        total = np.cumsum(held, axis=1)
        last = np.concatenate([number[:, 1:] != number[:, :-1], np.ones((len(some), 1), bool)], axis=1)
        upto = np.where(last, total, 0)
        before = np.concatenate([np.zeros((len(some), 1), np.float32), np.maximum.accumulate(upto, axis=1)[:, :-1]], axis=1)
        length = np.sqrt((np.where(last, total - before, 0) ** 2).sum(axis=1))
        out[some] = (weights[at] * value).sum(axis=1) / np.maximum(length, 1e-9)
        start += size
    return out


def projected(batch: list[str], basis: np.ndarray) -> np.ndarray:
    """Coordinates of the words' unit vectors in the space of ``basis``."""
    out = np.empty((len(batch), basis.shape[1]), dtype=np.float32)
    for start in range(0, len(batch), 500):
        some = batch[start:start + 500]
        at, value = triples(letter_codes(some))
        keep = np.unique(at[value > 0])
        local = np.zeros((len(some), len(keep)), dtype=np.float32)
        row, column = np.nonzero(value)
        np.add.at(local, (row, np.searchsorted(keep, at[row, column])), value[row, column])
        out[start:start + 500] = local @ basis[keep] / np.maximum(np.linalg.norm(local, axis=1, keepdims=True), 1e-9)
    return out


def landmark_basis(landmarks: list[str]) -> np.ndarray:
    """Orthonormal directions of the landmarks' vectors, without the near-empty ones."""
    vectors = dense(landmarks)
    value, direction = np.linalg.eigh(vectors @ vectors.T)
    used = value > 1e-3
    return vectors.T @ (direction[:, used] / np.sqrt(value[used]))


def fit_linear(x: np.ndarray, positive: np.ndarray, weight: np.ndarray, ridge: float,
               hinge: bool, steps: int = 300) -> np.ndarray:
    """Weights and bias that minimise the squared hinge or the logistic loss, by accelerated descent."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    sign, weight = np.where(positive, 1.0, -1.0), weight / weight.sum()
    rate = 1 / (ridge + (2 if hinge else 0.25) * np.linalg.eigvalsh((x * weight[:, None]).T @ x)[-1])
    now = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        margin = sign * (x @ ahead)
        slope = -2 * np.maximum(0, 1 - margin) if hinge else -1 / (1 + np.exp(np.clip(margin, -50, 50)))
        before, now = now, ahead - rate * (x.T @ (weight * slope * sign) + ridge * ahead)
        ahead = now + k / (k + 3) * (now - before)
    return now


def document_features(found: set[str], margin: dict[str, float]) -> list[float]:
    """The margins of the three worst words, and the number of words."""
    worst = sorted((min(1.0, margin[w]) for w in found), reverse=True)[:WITNESSES]
    return [*worst, *[-2.0] * (WITNESSES - len(worst)), float(np.log1p(len(found)))]


def learn(texts: Iterable[tuple[str | None, int]], seed: int = 0) -> dict:
    """The model of labelled texts: triple weights with a bias, and the score's own weights."""
    docs = [(words(text), bool(toxic)) for text, toxic in texts]
    toxic, clean = [d for d, t in docs if t], [d for d, t in docs if not t]
    random = np.random.default_rng(seed)
    in_toxic, in_clean = (Counter(w for d in group for w in d) for group in (toxic, clean))
    share = len(toxic) / len(docs)
    margin = {w: float(np.log((n + 1.5) / ((n + in_clean[w]) * share + 1.5))) for w, n in in_toxic.items()}
    often = [w for w, _ in in_clean.most_common(SAFE_WORDS // 2)]
    rest = sorted(set(in_clean) - set(often))
    safe = often + [rest[i] for i in random.permutation(len(rest))[:SAFE_WORDS - len(often)]]
    every = sorted({*in_toxic, *in_clean})
    for _ in range(ROUNDS):
        witnesses = Counter(w for d in toxic for w in sorted(d, key=lambda w: (-margin[w], w))[:WITNESSES])
        landmarks = [w for w, _ in witnesses.most_common(LANDMARKS // 2)]
        basis = landmark_basis(sorted({*landmarks, *safe[:LANDMARKS - len(landmarks)]}))
        x = projected([*witnesses, *safe], basis)
        positive = np.arange(len(x)) < len(witnesses)
        held = np.sqrt([in_clean[w] for w in safe])
        weight = np.concatenate([np.array([*witnesses.values()]) / witnesses.total(), held / held.sum()])
        line = fit_linear(x, positive, weight, 1e-4, hinge=True)
        weights, bias = (basis @ line[:-1]).astype(np.float32), float(line[-1])
        margin = dict(zip(every, (margins(every, weights) + bias).tolist()))
        # clean documents' words that look worst are the most telling examples
        worst = sorted(in_clean, key=lambda w: (-margin[w] * np.sqrt(in_clean[w]), w))[:SAFE_WORDS // 4]
        safe = [*dict.fromkeys(safe + worst)]
    x = np.array([document_features(d, margin) for d, _ in docs])
    positive = np.array([t for _, t in docs])
    return {"weights": weights, "bias": bias,
            "score": fit_linear(x, positive, np.ones(len(x)), 1e-4, hinge=False, steps=3000)}


def text_scorer(model: dict):
    """A function from texts to their scores, 0 to 1."""
    known: dict[str, float] = {}

    def score(texts: list[str | None]) -> np.ndarray:
        found = [words(t) for t in texts]
        if len(known) >= REMEMBERED:
            known.clear()
        new = [*set().union(*found).difference(known)]
        known.update(zip(new, (margins(new, model["weights"]) + model["bias"]).tolist()))
        x = np.array([document_features(d, known) for d in found])
        return 1 / (1 + np.exp(-np.clip(x @ model["score"][:-1] + model["score"][-1], -50, 50)))

    return score


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE) -> DataFrame:
    """About ``per_label`` documents of each label, picked by a hash: text and toxic."""
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = F.lit(0.0)
    for row in usable.groupBy(F.col("toxic") == 1).count().collect():
        share = F.when((F.col("toxic") == 1) == row[0], per_label / row["count"]).otherwise(share)
    picked = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # about two times per_label rows, however many labels there are
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def toxicity_score(docs: DataFrame, labelled: DataFrame) -> Column:
    """The score of each row's ``text``, from 0 to 1, learned from ``labelled`` on the driver."""
    rows = labelled.toPandas()
    learned = learn(zip(rows["text"], rows["toxic"] == 1)) if rows["toxic"].nunique() == 2 else None
    model = docs.sparkSession.sparkContext.broadcast(learned)

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = text_scorer(model.value) if model.value else lambda texts: np.zeros(len(texts))
        for texts in batches:
            yield pd.Series(np.concatenate([score(texts[i:i + 200].tolist()) for i in range(0, len(texts), 200)]
                                           or [np.zeros(0)]))

    return F.pandas_udf(scores, "double")("text")


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per document: doc_id, score (0 to 1; higher is likelier toxic) and predicted (1 or 0).

    ``labelled`` (text, toxic) is learned from on the driver and should be a bounded
    sample. Without an example of each label all scores are 0. Whole texts are read; null
    ones count as empty and are scored too. Repeated rows give repeated results. Extra
    columns are ignored.
    """
    return (docs.select("doc_id", toxicity_score(docs, labelled).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted to be toxic, each judged by its own text."""
    return docs.filter(toxicity_score(docs, labelled) < THRESHOLD)


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents to learn from; a third of the ids is held out."""
    return labelled_sample(docs, labels.filter(~held_out(F.col("doc_id"), 3, 1)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels."""
    docs, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    return (score_toxicity(docs, training_sample(docs, labels))
            .select("doc_id", F.coalesce(held_out(F.col("doc_id"), 3, 1), F.lit(False)).alias("held_out"),
                    "score", "predicted"))
