"""Identify a text's language by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed letter n-grams. The labelled texts of
each language are clustered, and a new text takes the language of the centroid with the
highest cosine. A text further from it than the labelled ones ever were is marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.sources.tables import table_path

SIZE = 1 << 13
CENTROIDS = 4
#: Labelled texts per language to learn from, about; a language with fewer gives all.
SAMPLE = 300
#: Texts are counted in pieces of this many letters, which bounds the memory.
PIECE = 1 << 20


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters as numbers from 1; whatever stands between them as one 0."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(is_letter(codes), codes, 0)
    both = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    return both[np.concatenate([[True], (both[1:] != 0) | (both[:-1] != 0)])]


#: Whether each code point is a letter; there are none from U+40000 on.
_letters = np.fromiter((chr(i).isalpha() for i in range(0x40000)), dtype=bool, count=0x40000)


def is_letter(codes: np.ndarray) -> np.ndarray:
    return _letters[np.minimum(codes, len(_letters) - 1)]


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the text's one to three letters in a row."""
    out = np.zeros(SIZE)
    codes = letter_codes(text)
    for start in range(0, len(codes), PIECE):
        c = codes[max(0, start - 2):start + PIECE]
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
        three = two[:-1] * np.uint32(0x85EBCA77) + c[2:]
        for grams in (c * np.uint32(0xC2B2AE3D), two * np.uint32(0x27D4EB2F), three * np.uint32(0x165667B1)):
            out += np.bincount(grams >> np.uint32(19), minlength=SIZE)
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by cosine, begun at texts far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = unit(np.stack([vectors[nearest == j].sum(axis=0) if (nearest == j).any() else c
                                 for j, c in enumerate(centres)]))
    return centres


def learn(rows: pd.DataFrame) -> dict:
    """The model of labelled texts (columns lang and text)."""
    counts = np.log1p(np.stack([ngram_counts(t) for t in rows["text"]]))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    vectors = unit(counts * idf)
    centres, langs, radius = [], [], []
    for lang, at in rows.groupby("lang").indices.items():
        own = clusters(vectors[at], CENTROIDS)
        centres.append(own)
        langs += [lang] * len(own)
        radius += [float((vectors[at] @ own.T).max(axis=1).min())] * len(own)
    return {"idf": idf, "centres": np.vstack(centres).T, "langs": langs, "least": radius}


def labelled_sample(docs: DataFrame, per_lang: int = SAMPLE) -> DataFrame:
    """About ``per_lang`` texts with a letter of every language, picked by a hash."""
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    share = [F.lit(v) for row in usable.groupBy("lang").count().collect()  # a row per language
             for v in (row["lang"], per_lang / row["count"])]
    if not share:
        return usable.select("lang", "text")
    picked = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000))
    return usable.filter(picked < F.create_map(*share)[F.col("lang")] * 1_000_000).select("lang", "text")


def predict_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (the cosine, 0 to 1) and rejected.

    ``labelled`` (doc_id, lang, text) is learned from; rows without a language or a letter
    teach nothing. A document whose text is null or has no letter gets ``und`` and 0, and
    so does every one if nothing is labelled. ``rejected`` marks texts that lie further
    from their centroid than any labelled text of its language. Whole texts are read.
    """
    rows = labelled_sample(labelled).toPandas()
    model = docs.sparkSession.sparkContext.broadcast(learn(rows) if len(rows) else None)

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = model.value
        for texts in batches:
            out = []
            for text in texts:
                if m is None or not text or not is_letter(
                        np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)).any():
                    out.append(("und", 0.0, False))
                    continue
                cosines = unit(np.log1p(ngram_counts(text)) * m["idf"]) @ m["centres"]
                best = int(cosines.argmax())
                out.append((m["langs"][best], min(1.0, float(cosines[best])), bool(cosines[best] < m["least"][best])))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])

    found = F.pandas_udf(nearest, "lang_pred string, score double, rejected boolean")
    return docs.select("*", found("text").alias("_found")).select("doc_id", "_found.*")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: its id's checksum leaves ``fold``."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    out = F.coalesce(held_out(F.col("doc_id"), 5, 0), F.lit(False))
    return (predict_languages(docs.select("doc_id", "text"), docs.filter(~out))
            .select("doc_id", out.alias("held_out"), "lang_pred", "score", "rejected"))
