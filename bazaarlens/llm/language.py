"""Languages of a document and their shares, by expectation-maximisation.

Hashed byte trigrams are counted per labelled language over the whole training
set. A document is then a mixture: each of its words comes from one language,
with the likelihood of the word's trigrams. Expectation-maximisation estimates
the shares, and a language joins a document's set only if it raises the log
likelihood by more than a penalty that grows with the logarithm of the length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.text import SPACES, as_bytes, documents, slices

BUCKETS = 1 << 15
LETTER = re.compile(r"[^\W\d_]")
_SPACE = np.isin(np.arange(256), list(SPACES))
_PLAIN = np.where(_SPACE, 32, np.arange(256)).astype(np.uint8)


def trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram at each byte of a text, and where its words start.

    The text must begin and end with a space. A word has the trigrams from the
    space before it to its last letter.
    """
    plain = _PLAIN[np.frombuffer(text.lower(), np.uint8)]
    b = plain.astype(np.uint32)
    mixed = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1)
    starts = np.flatnonzero((plain[:-2] == 32) & (plain[1:-1] != 32))
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text"):
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text").to_pylist()
        for lang in set(langs):
            joined = b" " + b" ".join(texts[i] for i in np.flatnonzero(langs == lang)) + b"  "
            found = np.bincount(trigrams(joined)[0], minlength=BUCKETS)
            totals[lang] = totals.get(lang, 0) + found
    for lang, found in totals.items():
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array([lang] * len(at)), pa.array(at), pa.array(found[at])],
                              names=["lang", "bucket", "n"])


def train(labelled: DataFrame) -> pd.DataFrame:
    """Log probabilities of trigram buckets (rows) per language (columns), sorted by name.

    ``labelled`` has text and lang; rows without either are left out. The table
    has at most 32,768 rows whatever the size of the input.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()) \
        .select("lang", as_bytes("text").alias("text"))
    counts = known.mapInArrow(_count, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = counts.pivot(index="bucket", columns="lang", values="n") \
        .reindex(range(BUCKETS)).fillna(0).sort_index(axis=1) + 0.5
    return np.log(table / table.sum())


def _shares(odds: np.ndarray, starts: np.ndarray, allowed: np.ndarray, rounds: int
            ) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages per document, and the log likelihood under them.

    ``odds`` has the scaled likelihood of each word (row) in each language.
    """
    sizes = np.diff(np.append(starts, len(odds)))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = odds * np.repeat(shares, sizes, axis=0)
        total = joint.sum(axis=1)
        joint /= total[:, None]
        shares = np.add.reduceat(joint, starts, axis=0) / sizes[:, None]
    total = (odds * np.repeat(shares, sizes, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(total), starts)


def mixtures(texts: list[bytes], table: np.ndarray, penalty: float = 4.0, rounds: int = 8
             ) -> np.ndarray:
    """Shares of the languages in each text; every text must have a word."""
    buckets, words = trigrams(b" " + b" \n ".join(texts) + b"   ")
    ends = np.cumsum([len(t) + 3 for t in texts])
    starts = np.searchsorted(words, np.append(0, ends[:-1]))
    scores = np.add.reduceat(table[buckets[words[0]:]], words - words[0], axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    # No word rules a language out alone: typing errors and names occur in any.
    odds = np.exp(np.maximum(scores, -12)).astype(np.float64)
    singles = np.add.reduceat(np.log(odds), starts, axis=0)
    best = singles.argmax(axis=1)
    rows = np.arange(len(texts))
    chosen = np.zeros_like(singles)
    chosen[rows, best] = 1
    result, likelihood = chosen.copy(), singles[rows, best]
    if table.shape[1] == 1:
        return result
    order, _ = _shares(odds, starts, np.ones_like(singles), rounds)
    sizes = np.diff(np.append(starts, len(odds)))
    active = rows
    while len(active):
        left = np.where(chosen[active] > 0, -1, order[active])
        wider = chosen[active].copy()
        wider[np.arange(len(active)), left.argmax(axis=1)] = 1
        mask = np.repeat(np.isin(rows, active), sizes)
        inner = np.append(0, np.cumsum(sizes[active])[:-1])
        shares, now = _shares(odds[mask], inner, wider, rounds)
        better = (now - likelihood[active] > penalty * np.log(sizes[active] + 1)) & (left.max(axis=1) >= 0)
        active = active[better]
        likelihood[active] = now[better]
        chosen[active], result[active] = wider[better], shares[better]
    return result


def _predict(batches: Iterator[pa.RecordBatch], table: np.ndarray, names: list[str]
             ) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text", 2 << 20):
        texts = batch.column("_text").to_pylist()
        has = [i for i, t in enumerate(texts) if names and LETTER.search(t.decode("utf-8", "replace"))]
        shares = np.zeros((len(texts), max(1, len(names))))
        if has:
            shares[has] = mixtures([texts[i] for i in has], table)
        top = shares.argmax(axis=1)
        scores = np.minimum(shares.max(axis=1), 1.0)
        found = [sorted(((names[j], float(row[j])) for j in np.flatnonzero(row)), key=lambda x: -x[1])
                 for row in shares]
        added = [pa.array([names[j] if s else "und" for j, s in zip(top, scores)], pa.string()),
                 pa.array(scores), pa.array([[n for n, _ in f] for f in found], pa.list_(pa.string())),
                 pa.array([[s for _, s in f] for f in found], pa.list_(pa.float64()))]
        kept = [(n, batch.column(n)) for n in batch.schema.names if n != "_text"]
        yield pa.record_batch([c for _, c in kept] + added,
                              names=[n for n, _ in kept] + ["lang_pred", "score", "languages", "shares"])


def identify(docs: DataFrame, model: pd.DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by lang_pred, score, languages and shares.

    ``languages`` lists the document's languages by falling share; the first is
    ``lang_pred`` and its share is ``score``. A text that is null or has no letter
    gets ``und``, 0 and empty lists. Input columns with these names are dropped.
    """
    added = ["lang_pred", "score", "languages", "shares"]
    kept = [c for c in docs.columns if c not in (*added, text, "_text")]
    rows = docs.select(*kept, as_bytes(text).alias("_text"))
    schema = ", ".join([*[f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept],
                        "lang_pred string, score double, languages array<string>, shares array<double>"])
    return rows.mapInArrow(partial(_predict, table=model.to_numpy(np.float32), names=list(model.columns)),
                           schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = documents(spark, tables_dir).withColumn("held_out", held_out)
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model)
