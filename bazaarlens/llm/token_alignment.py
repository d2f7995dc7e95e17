"""Align the tokens of two tokenizers, and count which ones stand for each other.

Both tokenizers cut the same bytes, each at its own places. Sparse matrices say
which bytes a token covers (tokens x bytes) and which group it belongs to
(tokens x groups), a group ending wherever both tokenizers end a token. Products
of such matrices, row by row as Gustavson does it, give the links: tokens with
common bytes, and tokens of one group.

Neither tokenizer joins a word to the space after it, so words with the space
before them are aligned once and reused. Links of the whole corpus are counted in
a first pass; a second one tells every document how common its links are. The most
frequent links, a bounded number, travel to all tasks; the rest are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlens.llm.text import as_bytes, documents, slices
from bazaarlens.session import stored

#: A link is a * LINK + b for the ids a and b of its tokens.
LINK = 1 << 32
#: Words that a task keeps before it starts anew.
CACHED_WORDS = 600_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")

Matrix = tuple[np.ndarray, np.ndarray]


def rows_of(sizes: np.ndarray, columns: np.ndarray | None = None) -> Matrix:
    """A 0/1 matrix in compressed rows: where each row starts, and the columns of its ones.

    Without ``columns``, every column has one 1 and the rows take them in order.
    """
    starts = np.append(0, np.cumsum(sizes))
    return starts, np.arange(starts[-1]) if columns is None else columns


def product(left: Matrix, right: Matrix) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the entries of ``left @ right`` that are not 0.

    Each row gathers the right-hand rows that its ones name. The matrices here are
    monotone, so repeated entries lie next to each other and are merged.
    """
    (starts, columns), (right_starts, right_columns) = left, right
    sizes = np.diff(right_starts)[columns]
    rows = np.repeat(np.repeat(np.arange(len(starts) - 1), np.diff(starts)), sizes)
    first = right_starts[:-1][columns] - (np.cumsum(sizes) - sizes)
    found = right_columns[np.repeat(first, sizes) + np.arange(len(rows))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
    return rows[new], found[new]


@dataclass(frozen=True)
class Alignment:
    """How two tokenizations of some bytes lie on each other.

    ``group_a`` and ``group_b`` tell each token's group. ``overlaps`` and ``shared``
    are pairs of token places: tokens with common bytes, and tokens of one group.
    """

    group_a: np.ndarray
    group_b: np.ndarray
    overlaps: tuple[np.ndarray, np.ndarray]
    shared: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, sizes_a: np.ndarray, sizes_b: np.ndarray) -> "Alignment":
        """Align tokens by their sizes in bytes; both must have the same sum."""
        ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        token_of_byte = np.repeat(np.arange(len(sizes_b)), sizes_b)
        bytes_b = rows_of(np.ones(len(token_of_byte), np.int64), token_of_byte)
        members_a = rows_of(np.ones(len(group_a), np.int64), group_a)
        members_b = rows_of(np.bincount(group_b, minlength=len(both)))
        return cls(group_a, group_b, product(rows_of(sizes_a), bytes_b), product(members_a, members_b))


#: How a byte-level vocabulary parts a text before it merges bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_level(tokenizer_json: str):
    """An encoder for a byte-level vocabulary of the tokenizers library, and its tokens' bytes.

    Where every merge makes the next id, ids alone tell the order of merges, and
    tiktoken gives the same tokens several times faster.
    """
    import tiktoken

    settings = json.loads(tokenizer_json)
    vocabulary, merges = settings["model"]["vocab"], settings["model"]["merges"]
    added = {token["content"] for token in settings["added_tokens"]}
    # Such vocabularies write a printable byte as itself and the others, in order, from 256 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
    parts = settings["pre_tokenizer"] or {}
    if [vocabulary[j] for j in joined] != list(range(256, 256 + len(joined))) or settings["normalizer"] or (
            parts.get("type") != "ByteLevel" or not parts.get("use_regex", True)):
        raise ValueError("the first tokenizer is not a plain byte-level BPE vocabulary")
    tokens = {bytes(byte_of[c] for c in name): i for name, i in vocabulary.items() if name not in added}
    encoder = tiktoken.Encoding("byte level", pat_str=PARTS, mergeable_ranks=tokens, special_tokens={})
    names = dict.fromkeys(range(max(vocabulary.values()) + 1), b"") | {i: t for t, i in tokens.items()}
    return encoder, list(names.values())


@lru_cache(maxsize=2)
def _tokenizers(first_json: str, second_model: bytes):
    """Both tokenizers, and the bytes of each of their tokens."""
    import sentencepiece

    second = sentencepiece.SentencePieceProcessor(model_proto=second_model)
    pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces):
        raise ValueError("the second tokenizer has pieces that join words; they can't be aligned alone")
    return *_byte_level(first_json), second, [
        bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(pieces)]


def words_of(text: str) -> list[str]:
    """Cut a text at single spaces between other characters than white space; they are left out."""
    first, *rest = re.split(r"(?<=\S)(?= \S)", text)
    return [first, *[word[1:] for word in rest]]


OTHER_SPACE = re.compile(r"[^\S \n]")


def _is_plain(text: str) -> bool:
    """Whether a cut at every space is right, as no white space lies next to a space or at an end.

    Texts with other white space than spaces and line feeds are not looked at closely.
    """
    return not (text[:1] in ("", " ", "\n") or text[-1] in " \n" or "  " in text or " \n" in text
                or "\n " in text or OTHER_SPACE.search(text))


class WordAligner:
    """Words with a space before them, aligned once.

    ``counts`` has a row of :data:`COUNTS` and of whether both tokenizers keep the
    bytes, ``groups`` the ids by group as text, and ``links`` the overlaps in order,
    those of word i from ``link_ends[i - 1]`` to ``link_ends[i]``. Word 0 stands for
    a text without tokens.
    """

    def __init__(self, first_json: str, second_model: bytes, links_only: bool = False):
        self.links_only = links_only
        self.first, self.bytes_a, self.second, self.bytes_b = _tokenizers(first_json, second_model)
        self.sizes_a, self.sizes_b = (np.fromiter(map(len, t), np.int64) for t in (self.bytes_a, self.bytes_b))
        self.names_a = [[f"{i}{mark}".encode() for i in range(len(self.bytes_a))] for mark in ",|"]
        self.names_b = [[f"{i}{mark}".encode() for i in range(len(self.bytes_b))] for mark in ",;"]
        self.names = [name for names in (*self.names_a, *self.names_b) for name in names]
        self.name_sizes = np.fromiter(map(len, self.names), np.int64)
        self.forget()

    def forget(self) -> None:
        # Words with white space at an end can't be found by a cut at every space.
        self.plain: dict[str, int] = {}
        self.other: dict[str, int] = {}
        self.groups = [b""]
        self.counts = np.zeros((1, len(COUNTS) + 1), np.int64)
        self.links, self.link_ends = np.empty(0, np.int64), np.zeros(1, np.int64)

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers, or None if one of them changes the bytes."""
        a = self.first.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        b = np.array(self.second.encode(text, num_threads=1), np.int64)
        # Byte-level tokens always keep the text; pieces may stand for other characters.
        same = b"".join(map(self.bytes_b.__getitem__, b.tolist())) == b" " + text.encode()
        return (a, b) if same else None

    def learn(self, words: list[str], places: dict[str, int], together: int) -> None:
        """Align new words, ``together`` at a time; only plain ones can stand in one text."""
        sizes = np.array([len(w.encode()) + 1 for w in words], np.int64)
        kept, found = np.ones(len(words), bool), []
        for start in range(0, len(words), together):
            part = words[start:start + together]
            ids = self._encode(" ".join(part))
            if ids is None:
                alone = [self._encode(word) for word in part]
                kept[start:start + together] = [x is not None for x in alone]
                found += [x for x in alone if x is not None]
            else:
                found.append(ids)
        ids_a, ids_b = (np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*found)) if found else (
            np.empty(0, np.int64), np.empty(0, np.int64))
        aligned = Alignment.of(self.sizes_a[ids_a], self.sizes_b[ids_b])

        word = np.repeat(np.flatnonzero(kept), sizes[kept])
        word_a, word_b = (word[np.cumsum(s[ids]) - 1] for s, ids in ((self.sizes_a, ids_a), (self.sizes_b, ids_b)))
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[:len(g)] for g in (aligned.group_a, aligned.group_b))
        per_word = partial(np.bincount, minlength=len(words))
        n_a, n_b, n_links = per_word(word_a), per_word(word_b), per_word(word_a[aligned.overlaps[0]])
        self.counts = np.concatenate([self.counts, np.stack(
            [n_a, n_b, per_word(word_a[last_a]), n_links, per_word(word_a[aligned.shared[0]]), kept], axis=1)])
        self.links = np.append(self.links, ids_a[aligned.overlaps[0]] * LINK + ids_b[aligned.overlaps[1]])
        self.link_ends = np.append(self.link_ends, self.link_ends[-1] + np.cumsum(n_links))
        first = len(self.plain) + len(self.other) + 1
        places.update(zip(words, range(first, first + len(words))))
        if self.links_only:
            return

        # Ids of a group follow each other, first those of a, then those of b.
        order = np.argsort(np.concatenate([aligned.group_a * 2, aligned.group_b * 2 + 1]), kind="stable")
        size_a, size_b = len(self.bytes_a), len(self.bytes_b)
        names = np.concatenate([ids_a + last_a * size_a, ids_b + 2 * size_a + last_b * size_b])[order]
        text = b"".join(map(self.names.__getitem__, names.tolist()))
        ends = np.append(0, np.cumsum(self.name_sizes[names]))[np.cumsum(n_a + n_b)].tolist()
        self.groups += [text[start:max(end - 1, start)] for start, end in zip([0, *ends], ends)]

    def _places(self, text: bytes) -> list[int]:
        try:
            decoded = text.decode()
        except UnicodeDecodeError:
            return [0]
        if not decoded:
            return [0]
        if not _is_plain(decoded):
            words = words_of(decoded)
            new = set(words).difference(self.plain, self.other)
            unusual = {w for w in new if not _is_plain(w)}
            self.learn(list(unusual), self.other, 1)
            self.learn(list(new - unusual), self.plain, 1000)
            return [self.plain[w] if w in self.plain else self.other[w] for w in words]
        words = decoded.split(" ")
        self.waiting.update(words)
        return words

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts as places in the tables, and where each text starts among them."""
        self.waiting: set[str] = set()
        parts = [self._places(text) for text in texts]
        self.learn(list(self.waiting.difference(self.plain)), self.plain, 1000)
        flat = [part if isinstance(part[0], int) else list(map(self.plain.__getitem__, part)) for part in parts]
        sizes = np.fromiter(map(len, flat), np.int64, len(flat))
        places, starts = np.fromiter(chain.from_iterable(flat), np.int64, sizes.sum()), np.cumsum(sizes) - sizes
        # A text has no tokens unless all its words keep their bytes.
        whole = np.logical_and.reduceat(self.counts[places, -1] > 0, starts)
        return np.where(np.repeat(whole, sizes), places, 0), starts


def _count_links(batches: Iterator[pa.RecordBatch], first_json: str, second_model: bytes
                 ) -> Iterator[pa.RecordBatch]:
    aligner = WordAligner(first_json, second_model, links_only=True)
    times = np.zeros(1, np.int64)

    def counted() -> pa.RecordBatch:
        links, place = np.unique(aligner.links, return_inverse=True)
        n = np.zeros(len(links), np.int64)
        np.add.at(n, place, np.repeat(times, np.diff(aligner.link_ends, prepend=0)))
        return pa.record_batch([pa.array(links), pa.array(n)], names=["link", "n"])

    for batch in slices(batches, "text"):
        if len(aligner.counts) > CACHED_WORDS:
            yield counted()
            aligner.forget()
            times = np.zeros(1, np.int64)
        places, _ = aligner.read(batch.column("text").to_pylist())
        times = np.append(times, np.zeros(len(aligner.counts) - len(times), np.int64))
        times += np.bincount(places, minlength=len(times))
    yield counted()


def count_links(docs: DataFrame, first_json: str, second_model: bytes) -> DataFrame:
    """(link, n, best): how often each pair of ids is linked, and whether no id of a has more links with b."""
    counts = docs.mapInArrow(partial(_count_links, first_json=first_json, second_model=second_model),
                             "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).where("n > 0")
    highest = F.max("n").over(Window.partitionBy(F.col("link") % LINK))
    return counts.withColumn("best", F.col("n") == highest)


def frequent_links(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most ``most`` of the most frequent links, sorted, with their numbers and whether they are best."""
    power = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(power.alias("power")).count().toPandas().sort_values("power", ascending=False)
    wanted = sizes["power"][sizes["count"].cumsum() <= most]
    least = int(wanted.min()) if len(wanted) else 1 << 30
    found = counts.where(power >= least).toPandas().sort_values("link")
    return (found["link"].to_numpy(np.int64), found["n"].to_numpy(np.int64), found["best"].to_numpy(np.int64))


DESCRIBED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, "
             "n_best long, count_sum long, groups_sha256 string, rest array<long>")


def _describe(batches: Iterator[pa.RecordBatch], first_json: str, second_model: bytes,
              frequent: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    aligner = WordAligner(first_json, second_model)
    links, n, best = (np.append(values, 0) for values in frequent)
    links[-1] = -1
    values, rare, rare_ends = np.zeros((1, 2), np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)
    row = TaskContext.get().partitionId() << 40
    for batch in slices(batches, "text"):
        if len(aligner.counts) > CACHED_WORDS:
            aligner.forget()
            values, rare, rare_ends = values[:1], rare[:0], rare_ends[:1]
        places, starts = aligner.read(batch.column("text").to_pylist())

        # What the new words' links add to a document, and those links that are not frequent.
        known = len(values)
        new = aligner.links[aligner.link_ends[known - 1]:]
        ends = np.append(0, aligner.link_ends[known:] - aligner.link_ends[known - 1])
        at = np.searchsorted(links[:-1], new)
        found = links[at] == new
        sums = np.cumsum(np.stack([best[at], n[at]], axis=1) * found[:, None], axis=0)
        values = np.concatenate([values, np.diff(np.concatenate([[[0, 0]], sums])[ends], axis=0)])
        rare = np.append(rare, new[~found])
        rare_ends = np.append(rare_ends, rare_ends[-1] + np.append(0, np.cumsum(~found))[ends[1:]])

        totals = np.add.reduceat(np.concatenate([aligner.counts[:, :-1], values], axis=1)[places], starts)
        ends = np.append(starts[1:], len(places))
        groups = [b";".join([aligner.groups[p] for p in places[i:j].tolist() if p]) for i, j in zip(starts, ends)]
        sizes = np.diff(rare_ends, prepend=0)[places]
        first = np.repeat(rare_ends[places] - sizes - (np.cumsum(sizes) - sizes), sizes)
        rest = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.add.reduceat(sizes, starts))).astype(np.int32),
                                        pa.array(rare[first + np.arange(sizes.sum())]))
        yield pa.record_batch(
            [pa.array(row + np.arange(len(starts))), batch.column("doc_id"), *map(pa.array, totals.T),
             pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups]), rest],
            names=[field.split()[0] for field in DESCRIBED.split(", ")])
        row += len(starts)


def align_tokens(docs: DataFrame, first_file: str, second_file: str, most_frequent: int = 1 << 18) -> DataFrame:
    """Align the tokens of every document by two tokenizers, a and b.

    ``first_file`` is a byte-level BPE vocabulary of the tokenizers library, which
    reads a space before the text; ``second_file`` a sentencepiece model that adds
    one itself. Returns per document n_a and n_b tokens, n_groups, n_links (token
    pairs with common bytes), n_shared (token pairs of one group), n_best (links
    whose count in the corpus is the highest of their id of b), count_sum (the sum
    of those counts) and groups_sha256, a hash of the ids by group.

    A text that is null, empty or malformed, or whose bytes a tokenizer changes, has
    no tokens: zeros and an empty hash. Rows with equal ids are separate documents;
    columns other than doc_id and text are ignored.
    """
    with open(first_file, encoding="utf-8") as first, open(second_file, "rb") as second:
        files = {"first_json": first.read(), "second_model": second.read()}
    texts = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
    counts = stored(count_links(texts, **files), "token-alignment")
    described = stored(texts.mapInArrow(
        partial(_describe, **files, frequent=frequent_links(counts, most_frequent)), DESCRIBED), "token-alignment")
    # Links that are not frequent enough to travel to all tasks.
    rest = described.select("row", F.explode("rest").alias("link")).join(counts, "link").groupBy("row").agg(
        F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more"))
    return described.join(rest, "row", "left").select(
        "doc_id", *COUNTS, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every document of the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
