"""Count the tokens of a unigram vocabulary without building them.

An Aho-Corasick automaton lists the vocabulary's pieces that end at each
character; dynamic programming carries the best score and its number of pieces.
Ties go to the piece that starts first, a character outside the vocabulary costs
ten points more than the worst piece, and it counts as its UTF-8 bytes: the rules
that unigram tokenizers with byte fallback follow. Text is split before every
space, so each distinct word is segmented once per worker while it is remembered.

Scores must be log probabilities. The scores of a BPE vocabulary are merge ranks,
so ``train`` estimates the probabilities of its pieces from a corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.text import as_bytes, documents
from bazaarlens.session import stored

SPACE = "\u2581"
UNKNOWN_PENALTY = 10.0
#: Words kept with their counts by each task.
CACHED_WORDS = 250_000


def load_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def _count_uses(batches: Iterator[pa.RecordBatch], vocabulary: list[tuple[str, float]]
                ) -> Iterator[pa.RecordBatch]:
    """How often the best segmentations of counted words use each piece."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, models

    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    uses = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in batches:
        words = [SPACE + w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()]
        found = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        times = np.repeat(batch.column("n").to_numpy(), list(map(len, found)))
        np.add.at(uses, np.fromiter(chain.from_iterable(found), np.int64, len(times)), times)
    pieces = np.flatnonzero(uses[1:])
    yield pa.record_batch([pa.array(pieces), pa.array(uses[1:][pieces])], names=["piece", "n"])


def train(docs: DataFrame, pieces: list[str], text: str = "text", rounds: int = 4
          ) -> list[tuple[str, float]]:
    """The pieces with their log probabilities in the best segmentations of all texts.

    Probabilities start equal; each round segments every distinct word with the
    last ones and counts the pieces. A piece that is never used counts as half a use.
    """
    # A space at the start of a text is the one that every text gets there.
    plain = F.regexp_replace(F.translate(text, SPACE, " "), "^ ", "")
    words = stored(docs.where(F.length(text) > 0).select(F.explode(F.split(plain, " ")).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                   .select(F.col("word").cast("binary").alias("word"), "n"), "word-counts")
    scores = np.full(len(pieces), -np.log(len(pieces)))
    for _ in range(rounds):
        vocabulary = list(zip(pieces, scores.tolist()))
        used = words.mapInArrow(partial(_count_uses, vocabulary=vocabulary), "piece long, n long") \
            .groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        uses = np.full(len(pieces), 0.5)
        uses[used.piece.to_numpy(np.int64)] += used.n.to_numpy(np.float64)
        scores = np.log(uses / uses.sum())
    return list(zip(pieces, scores.tolist()))


class PieceCounter:
    """Number of pieces in the best segmentation of a text."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        scores, counts = [0.0], [0]
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.pieces.iter(word):
            ending[end].append(piece)
        for end, found in enumerate(ending):
            best, count = None, 0
            for length, score in found:  # the longest piece comes first
                start = end + 1 - length
                if best is None or scores[start] + score > best:
                    best, count = scores[start] + score, counts[start] + 1
            if not found or found[-1][0] != 1:
                total = scores[end] + self.unknown
                if best is None or total > best:
                    best, count = total, counts[end] + len(word[end].encode("utf-8", "replace"))
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        words = words[1:] if not words[0] else words
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.word(SPACE + word)
        return sum(map(self.known.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text",
                 output: str = "n_tokens") -> DataFrame:
    """Add each text's number of tokens; 0 for a null or empty text.

    A column named like the output is replaced. Equal rows get equal counts.
    """
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(vocabulary)
        for texts in batches:
            yield pd.Series([counter(t.decode("utf-8", "replace")) for t in texts], dtype="int64")

    return docs.withColumn(output, F.pandas_udf(count, "long")(as_bytes(text)))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model of the pieces in TOKENIZER_DIR's folder.

    The probabilities of the pieces come from the same documents.
    """
    docs = documents(spark, tables_dir)
    pieces = [p for p, _ in load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))]
    return count_tokens(docs, train(docs, pieces)).select("doc_id", "n_tokens")
