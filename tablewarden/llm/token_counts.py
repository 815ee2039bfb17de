"""Count a text's word pieces in linear time, without building the pieces.

Greedy longest-match tokenizing backs up whenever a piece ends. An automaton avoids
that: a trie of the vocabulary whose nodes know, for the case that no edge fits, how
many pieces are then complete and at which node the rest of the word continues.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.sources.tables import table_path

VOCABULARY_FILE = "piece_bpe_32k.model"
#: Begins every word, in the vocabulary too.
START = "\u2581"
#: So many words' counts are remembered by a task, and then forgotten at once.
REMEMBERED = 200_000


class PieceCounter:
    """The automaton of a vocabulary. A letter without a piece costs a piece for each of its bytes."""

    def __init__(self, pieces: Iterable[str]):
        pieces = set(pieces)
        self.edges: list[dict[str, int]] = [{}]
        cost = [0]  # of a node's text as one piece; 0 if it is none
        for piece in [*pieces, *{letter for piece in pieces for letter in piece}]:
            node = 0
            for letter in piece:
                if letter not in self.edges[node]:
                    self.edges[node][letter] = len(self.edges)
                    self.edges.append({})
                    cost.append(0)
                node = self.edges[node][letter]
            cost[node] = 1 if piece in pieces else len(piece.encode())
        #: Where a node's text goes on once its complete pieces, ``popped``, are counted.
        self.back, self.popped = [0] * len(self.edges), cost
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for letter, child in self.edges[node].items():
                queue.append(child)
                if not cost[child]:
                    rest, count = self.back[node], self.popped[node]
                    while letter not in self.edges[rest]:
                        rest, count = self.back[rest], count + self.popped[rest]
                    self.back[child], self.popped[child] = self.edges[rest][letter], count

    def count(self, word: str) -> int:
        """Pieces of ``word`` when each in turn is the longest that fits."""
        edges, back, popped = self.edges, self.back, self.popped
        node = total = 0
        for letter in word:
            while node and letter not in edges[node]:
                total += popped[node]
                node = back[node]
            if letter in edges[node]:
                node = edges[node][letter]
            else:
                total += len(letter.encode("utf-8", "replace"))
        while node:
            total += popped[node]
            node = back[node]
        return total


def read_pieces(vocabulary: str) -> list[str]:
    """The pieces of a SentencePiece model file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def text_counter(pieces: list[str]):
    """A function from a text to its number of pieces."""
    counter, known = PieceCounter(pieces), {}

    def count(text: str | None) -> int:
        total = 0
        for word in (text or "").split():
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[word] = counter.count(START + word)
            total += n
        return total

    return count


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id and n_tokens of its whole text, word by word.

    ``vocabulary`` is the path of a SentencePiece model on the driver's machine; its
    pieces go to the executors with the job. White space only separates words. Null and empty texts have 0 tokens. Repeated
    rows are counted each. Extra columns are ignored.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(vocabulary))

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = text_counter(pieces.value)
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return docs.select("doc_id", F.pandas_udf(counts, "long")("text").alias("n_tokens"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's length in word pieces, by the vocabulary in the folder
    ``tokenizers`` (that of the environment variable TOKENIZER_DIR by default)."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(spark.read.parquet(table_path(folder, "documents")), vocabulary)
