"""Alignment of two tokenizers against a plain count over whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from bazaarlens.llm.token_alignment import align_tokens


def _files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _expected(texts: list[str | None]) -> list[tuple]:
    """Tokenize whole texts and compare every token of one side with every one of the other."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(_files()[0]), sentencepiece.SentencePieceProcessor(model_file=_files()[1])
    first.encode_special_tokens = True
    first.decoder = decoders.ByteLevel()
    alphabet = {b: c for b, c in zip(
        [*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    for b in range(256):
        alphabet.setdefault(b, chr(256 + sum(x not in range(33, 127) and x not in range(161, 173)
                                             and x not in range(174, 256) for x in range(b))))
    byte_of = {c: b for b, c in alphabet.items()}
    links, spans, rows = [], [], []
    for text in texts:
        sides = []
        if text:
            a = first.encode(" " + text, add_special_tokens=False)
            sides.append([(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens)])
            sides.append([(i, bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                           else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)])
        if not text or any(b"".join(b for _, b in side) != b" " + text.encode() for side in sides):
            sides = [[], []]
        placed = []
        for side in sides:
            at, out = 0, []
            for i, b in side:
                out.append((i, at, at + len(b)))
                at += len(b)
            placed.append(out)
        spans.append(placed)
        links.append([(i, j) for i, s, e in placed[0] for j, t, f in placed[1] if s < f and t < e])
    counts = Counter(pair for pairs in links for pair in pairs)
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    for (a, b), pairs in zip(spans, links):
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[[str(i) for i, _, e in side if start < e <= end] for side in (a, b)]
                  for start, end in zip([0, *cuts], cuts)]
        text = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups)
        rows.append((len(a), len(b), len(cuts), len(pairs), sum(len(x) * len(y) for x, y in groups),
                     sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows


@pytest.mark.parametrize("most_frequent", [1 << 18, 40])
def test_alignment_equals_a_plain_count(spark, data_dir, most_frequent):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").where(
        "n_chars < 3000 or n_chars is null").limit(60).collect()]
    rng = random.Random(3)
    # Made up to have white space, marks and scripts in unusual places.
    texts += ["".join(rng.choices("ab  the\n\té日.,'s    0x=-\U0001f600", k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", " ", "  ", "a ", " a", "a  b", "\n", "<|endoftext|> <s> </s> <0x41>", "a▁b c", "x\x00y",
              "word" * 500, "==== " * 300, "the the", "the the"]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *_files(), most_frequent=most_frequent).collect()}
    for i, expected in enumerate(_expected(texts)):
        assert got[i] == expected, texts[i]


def test_alignment_of_an_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *_files()).count() == 0


def test_a_long_word_and_repeated_ids(spark):
    rows = [(1, "ab" * 300_000), (1, None), (None, "a b")]
    got = align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *_files()).collect()
    assert sorted(r.n_groups > 0 for r in got) == [False, True, True]
