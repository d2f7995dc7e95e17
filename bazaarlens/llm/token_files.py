"""Write token ids as Arrow files of equal-length sequences, and read documents back.

Documents are sorted over range partitions, by id or as asked, and every partition writes two
files in the Arrow file format. ``*.ids.arrow`` holds record batches with the
fixed-size-list columns ``input_ids`` and ``attention_mask``: memory-mapped, any
sequence is an array without a copy. Documents follow each other without gaps;
the mask, a bit per id, is false after the last one. ``*.docs.arrow`` tells where each document lies.

File names are new for every attempt, and a table of the files that finished
attempts wrote is kept as Parquet, so a lost executor leaves no wrong file in the
result. Vocabularies under 65,536 entries take two bytes an id.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlens.llm.text import as_bytes, documents
from bazaarlens.session import ensure_checkpoint_dir, stored

FILES = "part long, ids_file string, docs_file string, n_tokens long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
SPANS = "doc_id long, start long, n_tokens long, ids_crc32 long"
#: Words kept with their ids by each Python worker: at most, and after making room.
#: The first ones stay, since frequent words come early.
CACHED_WORDS, KEPT_WORDS = 300_000, 270_000
#: Marks that may be tokens of their own after a letter.
MARKS = b".,;:!?"
#: Stands between words that are encoded together: a control character that texts hardly hold.
BORDER = b"\x1f"
#: Shows whether a tokenizer treats words alike alone and in a text, whatever lies between them.
PROBE = "One two, three  four.\n5 6\tseven; (8) x-y: don't! Why? Why?! é ß 中文 12 345, \r\n end".encode()


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str, dtype: str) -> Callable[[bytes], bytes]:
    """A function from a text to its ids as bytes.

    Where no token spans white space or joins a letter to a mark, each distinct word
    is encoded once and reused. Other tokenizers get whole texts.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode_all(texts: list[bytes]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts],
                                                add_special_tokens=False)
        return [np.array(e.ids, dtype).tobytes() for e in encodings]

    def encode_whole(text: bytes) -> bytes:
        return encode_all([text])[0]

    by_word = _word_encoder(encode_all, dtype)
    spaced = any(len(t.content.split()) != 1 or t.lstrip or t.rstrip
                 for t in tokenizer.get_added_tokens_decoder().values())
    return encode_whole if spaced or by_word(PROBE) != encode_whole(PROBE) else by_word


def _word_encoder(encode_all: Callable[[list[bytes]], list[bytes]], dtype: str) -> Callable[[bytes], bytes]:
    """Encode a text word by word, each without a mark at its end, and remember the words."""
    known: dict[bytes, bytes] = {}
    width, border = np.dtype(dtype).itemsize, np.frombuffer(encode_all([BORDER])[0], dtype)

    def learn(words: Iterable[bytes]) -> None:
        """Encode words as one text, which takes less time than one by one, and cut it at the borders."""
        words = list(words)
        ids, = encode_all([(b" " + BORDER + b" ").join(words)])
        cuts = width * np.flatnonzero(np.isin(np.frombuffer(ids, dtype), border))
        if len(cuts) == len(words) - 1:
            starts, ends = [0, *(cuts + width).tolist()], [*cuts.tolist(), len(ids)]
            known.update((w, ids[start:end]) for w, start, end in zip(words, starts, ends))
        else:  # a word holds the border's id, or it has several
            known.update(zip(words, encode_all(words)))

    learn(MARKS[i:i + 1] for i in range(len(MARKS)))

    def encode(text: bytes) -> bytes:
        words = text.split()
        found = list(map(known.get, words))
        new = {word for word, ids in zip(words, found) if ids is None}
        if new:
            if len(known) > CACHED_WORDS:
                for word in list(known)[KEPT_WORDS:]:
                    del known[word]
            marked = [w for w in new if w[-1] in MARKS and w[-2:-1].isalpha()]
            plain = new.difference(marked).union(w[:-1] for w in marked).difference(known)
            if plain:
                learn(plain)
            known.update((w, known[w[:-1]] + known[w[-1:]]) for w in marked)
            found = [known[word] if ids is None else ids for word, ids in zip(words, found)]
        return b"".join(found)

    return encode


def _write(batches: Iterator[pa.RecordBatch], tokenizer_json: str, dtype: str, folder: str,
           length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = text_encoder(tokenizer_json, dtype), np.array([end_id], dtype).tobytes()
    width, rows = np.dtype(dtype).itemsize, 256
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    part = TaskContext.get().partitionId()
    name = f"{root}/part-{part:06d}-{uuid.uuid4().hex}"
    item = pa.from_numpy_dtype(dtype)
    schema = pa.schema([("input_ids", pa.list_(item, length)),
                        ("attention_mask", pa.list_(pa.bool_(), length))])

    with (fs.open_output_stream(f"{name}.ids.arrow") as ids_sink,
          fs.open_output_stream(f"{name}.docs.arrow") as docs_sink,
          pa.ipc.new_file(ids_sink, schema) as ids_file,
          pa.ipc.new_file(docs_sink, DOCUMENTS) as docs_file):
        waiting, held, start = [], 0, 0

        def flush(last: bool) -> None:
            nonlocal waiting, held
            ids = np.frombuffer(b"".join(waiting), dtype)
            full = -(-len(ids) // length) if last else len(ids) // length
            take = min(full * length, len(ids))
            padded, mask = np.zeros(full * length, dtype), np.zeros(full * length, bool)
            padded[:take], mask[:take] = ids[:take], True
            if full:
                ids_file.write_batch(pa.record_batch([
                    pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
                    pa.FixedSizeListArray.from_arrays(pa.array(mask), length)], schema=schema))
            waiting, held = [ids[take:].tobytes()], (len(ids) - take) * width

        for batch in batches:
            counts = []
            for text in batch.column("text"):
                ids = encode(text.as_py()) + end
                waiting.append(ids)
                held += len(ids)
                counts.append(len(ids) // width)
                if held >= rows * length * width:
                    flush(last=False)
            ends = start + np.cumsum(counts, dtype=np.int64)
            docs_file.write_batch(pa.record_batch(
                [batch.column("doc_id"), pa.array(ends - counts), pa.array(counts, pa.int64())],
                schema=DOCUMENTS))
            start = int(ends[-1]) if counts else start
        flush(last=True)
    yield pa.record_batch([pa.array([part]), pa.array([f"{name}.ids.arrow"]),
                           pa.array([f"{name}.docs.arrow"]), pa.array([start])],
                          names=["part", "ids_file", "docs_file", "n_tokens"])


def write_sequences(docs: DataFrame, tokenizer_file: str, folder: str, length: int = 2048,
                    end_id: int = 1, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Tokenize documents in the given order, write the files and return their table.

    ``docs`` has doc_id, text and the columns of ``order``; others are ignored. A
    null text is an empty one, which leaves only its end id. Nulls come first in the
    order; documents with equal values are written one after the other. An empty
    table gives no documents.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    from tokenizers import Tokenizer

    dtype = "uint16" if Tokenizer.from_str(tokenizer_json).get_vocab_size() < 1 << 16 else "uint32"
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(root)
    places = [f"_place{i}" for i in range(len(order))]
    ordered = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"),
                          *[F.col(c).alias(place) for c, place in zip(order, places)]) \
        .repartitionByRange(*places).sortWithinPartitions(*places)
    files = ordered.select("doc_id", "text").mapInArrow(partial(_write, tokenizer_json=tokenizer_json, dtype=dtype,
                                       folder=folder, length=length, end_id=end_id), FILES)
    return stored(files, "token-files")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    fs, _ = pyarrow.fs.FileSystem.from_uri(folder)
    for file in (row for batch in batches for row in batch.to_pylist()):
        with (fs.open_input_file(file["ids_file"]) as ids_source,
              fs.open_input_file(file["docs_file"]) as docs_source):
            sequences, docs = pa.ipc.open_file(ids_source), pa.ipc.open_file(docs_source)
            at, ids, first = 0, np.empty(0, np.uint32), 0
            for i in range(docs.num_record_batches):
                part = docs.get_batch(i)
                sums = []
                for start, n in zip(part.column("start").to_numpy(), part.column("n_tokens").to_numpy()):
                    crc, end = 0, start + n
                    while start < end:
                        if start >= first + len(ids):
                            first += len(ids)
                            column = sequences.get_batch(at).column("input_ids")
                            ids, at = column.values.to_numpy().astype("<u4"), at + 1
                        stop = min(end, first + len(ids))
                        crc = zlib.crc32(ids[start - first:stop - first], crc)
                        start = stop
                    sums.append(crc)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(part.column("start").to_numpy() + file["ahead"]),
                     part.column("n_tokens"), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Each written document: where its ids start among all, how many, and their CRC-32."""
    ahead = F.sum("n_tokens").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    numbered = files.withColumn("ahead", F.coalesce(ahead, F.lit(0)))
    return numbered.repartition(max(1, files.count())).mapInArrow(partial(_read, folder=folder), SPANS)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def new_folder(spark: SparkSession) -> str:
    """A new folder for token files under the shared work folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/bazaarlens/token-sequences/{uuid.uuid4().hex}"


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole corpus as token files and describe every document from them."""
    folder = new_folder(spark)
    return read_documents(write_sequences(documents(spark, tables_dir), default_tokenizer(), folder),
                          folder)
