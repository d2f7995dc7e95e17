"""Mixing, languages, token counts and files, surrogates, addresses and the pipeline."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bazaarlens.llm import language, mixing, url_filter
from bazaarlens.llm.private_data import Surrogates, replace_entities, replace_private_data
from bazaarlens.llm.token_counts import (SPACE, PieceCounter, document_token_counts, load_vocabulary,
                                           train)
from bazaarlens.llm.token_files import _word_encoder, read_documents, write_sequences
from bazaarlens.session import stored


@pytest.fixture(scope="module")
def odd_texts(data_dir, spark) -> list[str]:
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(150).collect()]
    return [*texts, None, "", " ", "\n\t x", "Ünïcode ΑΣ ΣΑΣ <|endoftext|> \u00a0 e\u0301 \U0001f600", "don't we'll"]


def test_mix_meets_targets_and_serves_equal_rows(spark):
    rng = random.Random(1)
    rows = [(s, rng.randrange(0, 60), rng.getrandbits(63)) for s, n in
            (("a", 900), ("b", 3000), ("c", 700), (None, 500)) for _ in range(n)]
    rows += [rows[0]] * 3
    sized = spark.createDataFrame(rows, "source string, size long, key long")
    got = mixing.mix_sources(sized).groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"),
        F.sum(F.col("size") * F.col("times")).alias("taken"), F.max("times").alias("most")).collect()
    sizes = {r.source: r.size for r in got}
    weights, targets, capped = dict(zip(("a", "b", "c", None), (5, 2, 1, 5))), {}, set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        free = sum(w for s, w in weights.items() if s not in capped)
        targets = {s: 2 * sizes[s] if s in capped else rest * w / free for s, w in weights.items()}
        if not (over := {s for s in targets if targets[s] > 2 * sizes[s]}):
            break
        capped |= over
    for r in got:
        assert r.target == pytest.approx(targets[r.source]) and r.most <= 2
        assert abs(r.taken - r.target) <= 120
    assert mixing.mix_sources(sized.where("false")).count() == 0


def test_languages_of_held_out_and_mixed_documents(spark, data_dir):
    found = stored(language.document_languages(spark, f"{data_dir}/sf0.01"), "test")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred"))
                                                                     .cast("int"))).first()[0]
    assert right > 0.97
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.train(docs)
    long = {r.lang: r.text for r in docs.where("n_chars between 1500 and 3000 and lang in ('en', 'de')").collect()}
    rows = [("x", long["en"] + " " + long["de"]), ("x", None), ("x", "12 34"), ("x", "")]
    got = language.identify(spark.createDataFrame(rows, "score string, text string"), model).collect()
    assert sorted(len(r.languages) for r in got) == [0, 0, 0, 2]
    assert sorted(r.lang_pred for r in got)[1:] == ["und"] * 3
    assert {x for r in got for x in r.languages} == {"en", "de"}
    assert language.train(docs.where("false")).shape[1] == 0


def test_token_counts_equal_those_of_the_tokenizer(odd_texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    least = min(score for _, score in vocabulary)
    single = [(f"<0x{i:02X}>", least) for i in range(256)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary, *single], 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    rng, count = random.Random(2), PieceCounter(vocabulary)
    made_up = ["".join(rng.choices(f"ab the\n é日{SPACE}xyz  ing", k=rng.randrange(40))) for _ in range(500)]
    for text in [t or "" for t in odd_texts] + made_up:
        assert count(text) == len(tokenizer.encode(text).ids), text


def test_token_counts_rest_on_probabilities_of_the_pieces(spark, data_dir):
    from sentencepiece import SentencePieceProcessor

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    vocabulary = train(docs, [piece for piece, _ in load_vocabulary(model_file)])
    assert sum(np.exp([score for _, score in vocabulary])) == pytest.approx(1)
    merges = SentencePieceProcessor(model_file=model_file)
    sentence = "The quick brown fox jumps over the lazy dog, and then it goes home to sleep."
    assert PieceCounter(vocabulary)(sentence) <= 1.2 * len(merges.encode(sentence))
    counted = document_token_counts(spark, f"{data_dir}/sf0.001").agg(F.sum("n_tokens")).first()[0]
    assert counted == pytest.approx(sum(len(merges.encode(r.text or "")) for r in docs.collect()), rel=0.05)


def test_new_words_of_a_text_are_encoded_in_one_go():
    given = []

    def letters(texts: list[bytes]) -> list[bytes]:
        given.extend(texts)
        return [np.array(list(b"".join(t.split())), "uint16").tobytes() for t in texts]
    encode = _word_encoder(letters, "uint16")
    given.clear()
    # The last text holds the character that separates words while they are encoded.
    for text, calls in ((b" ".join(b"w%d." % i for i in range(500)), 1), (b"w1. new w2", 2), (b"a\x1fb c \x1f", 6)):
        assert encode(text) == np.array(list(b"".join(text.split())), "uint16").tobytes()
        assert len(given) <= calls


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_give_back_every_document(spark, odd_texts, scratch, name):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, at, want = Tokenizer.from_file(vocabulary), 0, []
    for i, text in enumerate(odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(odd_texts)], "doc_id long, text string, start int")
    files = write_sequences(docs.repartition(4), vocabulary, scratch, length=64)
    assert sorted(map(tuple, read_documents(files, scratch).collect())) == want
    total = 0
    for file in files.collect():
        for batch in (f := pa.ipc.open_file(pa.memory_map(file.ids_file))) and map(f.get_batch, range(f.num_record_batches)):
            assert batch.column("input_ids").type == pa.list_(pa.uint16(), 64)
            batch.column("input_ids").values.to_numpy(zero_copy_only=True)
            total += batch.column("attention_mask").values.true_count
    assert total == at
    empty = write_sequences(docs.where("false"), vocabulary, scratch)
    assert read_documents(empty, scratch).count() == 0


def test_surrogates_keep_kind_identity_and_distinctness(spark):
    # All names, numbers and secrets here are made up for the test.
    text = ("Anna Smith (anna.smith@corp.example, +1 (988) 555-2485) met John Petersen. Anna paid with "
            "4041894974608795 from 42.144.35.254; Smith left. password=b7db7aa4a5fcc78305 Мария Иванова")
    surrogates = Surrogates(b"key")
    out, n = replace_entities(text, surrogates)
    for private in ("Anna", "Smith", "anna", "555-2485", "Petersen", "4041894974608795", "42.144", "b7db", "Мария"):
        assert private not in out
    assert n == 13 and len(out.split()) == len(text.split()) and out.endswith("ова")
    assert out.split()[0] == out.split(". ")[1].split()[0]
    assert replace_entities(text, surrogates) == (out, n)
    for kind in ("surname", "phone"):
        values = [f"{i:03d}" for i in range(1000)]
        changed = [surrogates.scramble(v, kind) for v in values]
        assert sorted(changed) == values and not any(a == b for a, b in zip(values, changed))
    rows = [(None, 1), ("", 1), ("Clean text, 12 words in 2024.", 1)]
    docs = spark.createDataFrame(rows, "text string, n_entities int")
    assert sorted(map(tuple, replace_private_data(docs, b"key").collect()), key=str) == sorted(
        [(t, 0) for t, _ in rows], key=str)


@pytest.mark.parametrize("case", [str.lower, str.upper])
def test_quoted_secrets_are_replaced(case):
    # These secrets are made up for the test.
    surrogates, value = Surrogates(b"key"), case("b7db7aa4cafefc78305")
    for before, after in (('token = "', '" x'), ("password='", "'"), ('{"api_key": "', '"}'), ("secret: “", "”!!"),
                          ("token=", " x")):
        out, n = replace_entities(case(before) + value + after, surrogates)
        assert (out, n) == (case(before) + surrogates.scramble(value, "secret") + after, 1)
    out, n = replace_entities('password = "p$w!kd#longer"', surrogates)
    assert n == 1 and "kd#longer" not in out


@pytest.mark.parametrize("number", ["+45 12 34 56 78", "+45-12-34-56-78", "4 0 4 1 8 9 4 9 7 4 6 0 8 7 9 5", "1.2.3.4"])
def test_numbers_are_replaced_without_other_entities(number):
    # These numbers are made up for the test.
    out, n = replace_entities(f"Call {number} now", Surrogates(b"key"))
    assert n == 1 and number not in out


def test_most_people_in_labelled_sentences_are_found():
    # These people are made up for the test; the words after the bar are their names.
    labelled = """Jane Porter signed it, and Jane left.|Jane Porter
        We asked Mark Hollis about it.|Mark Hollis
        Gestern kam Hans Gruber an.|Hans Gruber
        The note by José García-Ruiz is lost.|José García Ruiz
        A call from Karen O'Neill came late.|Karen Neill
        Then Peter J. Larkin spoke.|Peter Larkin
        Yesterday Ludo Brandt was here.|Ludo Brandt
        Dr. Okonkwo saw the patient.|Okonkwo
        Sie sprach mit Frau Zwickel darüber.|Zwickel
        Hello, my name is Xiomara Quill.|Xiomara Quill
        Вчера Игорь Петренко звонил.|Игорь Петренко
        Thank you, Mr President, for the General Public License.|
        The Apache License and New York stay.|"""
    surrogates, found, total = Surrogates(b"key"), 0, 0
    for line in labelled.splitlines():
        text, names = line.strip().split("|")
        out, n = replace_entities(text, surrogates)
        found += sum(name not in out for name in names.split())
        total += len(names.split())
        assert names or (out, n) == (text, 0)
    assert total == 21 and found >= 19


def test_address_parts_rules_and_model(spark):
    cases = {
        "https://M.Example.com/en/1?q=/x#y": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/fr/9": ("a.net", "/fr/9", "net/fr/", "block"),
        "x://a.net?u=b://c.com/": ("a.net", "", None, "allow"),
        "http://www.cheap-pills.example.org/en/5": ("www.cheap-pills.example.org", "/en/5", None, "block"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    model = url_filter.train(url_filter.labelled_addresses(spark))
    urls = spark.createDataFrame([(u, 1) for u in cases], "url string, features int")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(urls, model).collect()}
    assert got == cases


def test_token_files_keep_the_order_of_the_mix(spark):
    rng = random.Random(8)
    rows = [(i, source, " ".join(rng.choices("abcdefgh", k=rng.randrange(5, 30))))
            for i, source in enumerate(["a"] * 1500 + ["b"] * 900 + ["c"] * 600)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, source string, text string"), "test")
    mixed = stored(corpus_pipeline.mix_to_weights(spark, docs, ""), "test")
    written = [r.doc_id for r in corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()]
    assert len(written) == mixed.count() > len(set(written))
    sources = np.array([rows[i][1] for i in written])
    for source in "abc":
        share = (sources == source).mean()
        for stretch in np.array_split(sources, 10):
            assert (stretch == source).mean() == pytest.approx(share, abs=0.04)
    last = {}
    for at, i in enumerate(written):
        assert at - last.get(i, -len(rows)) > 500
        last[i] = at


def test_pipeline_runs_on_odd_rows_and_keeps_clean_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(docs.limit(5)).withColumn("kept", F.lit("extra"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        assert docs.count() > 0.6 * before
