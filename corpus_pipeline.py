"""Turn a folder of raw documents into training sequences.

Every stage takes the documents that the stage before it kept, and all but the
last return the columns of the documents table. Stages are written as Parquet and
read again, so a stopped run can go on from the last table that was finished.

    spark-submit --py-files bazaarlens.zip corpus_pipeline.py TABLES_DIR OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.decontamination import find_leaks
from bazaarlens.llm.mixing import mix_sources
from bazaarlens.llm.quality import filter_documents, without_lines
from bazaarlens.llm.similar_texts import similar_groups
from bazaarlens.llm.text import count_words, documents
from bazaarlens.llm.token_files import default_tokenizer, new_folder, read_documents, write_sequences
from bazaarlens.session import build_session, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop repetitive and depleted documents, and lines that a host prints on many pages.

    Null and empty texts have fewer words than a document needs, so they go.
    """
    text = without_lines("text", "source", "removed_lines")
    kept = filter_documents(docs).where("kept").withColumn("text", text)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Of rows equal in id and text one stays. Rows without an id stay or go together.
    """
    groups = similar_groups(docs, words=5, percent=80)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))

    def keys(doc_id: str, text_key: Column) -> dict[str, Column]:
        return {"_id": F.coalesce(F.col(doc_id).cast("long"), F.lit(0)), "_no_id": F.col(doc_id).isNull(),
                "_text": text_key}
    # Both steps need the same partitioning, so each text moves once.
    rows = kept.select(*[c.alias(name) for name, c in keys("doc_id", F.col("text_key")).items()]).distinct()
    return docs.withColumns(keys("doc_id", F.xxhash64("text"))).join(rows, rows.columns) \
        .dropDuplicates(rows.columns).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop every document that contains an item of the benchmark; null and empty texts stay."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_leaked")), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every source its share of the mix; a document served twice has two rows.

    The rows are sorted by finish time, so each source keeps its share throughout and
    the two rows lie far apart. Documents without words are never served.
    """
    key = F.xxhash64("doc_id", "source", "text")
    sized = stored(docs.select("source", count_words(F.col("text")).alias("size"), key.alias("key")), "mix")
    times = mix_sources(sized).where("times > 0").groupBy(F.col("key").alias("_key")).agg(
        F.max("finish_times").alias("_times"))
    return docs.join(times, key == F.col("_key")).withColumn("_time", F.explode("_times")) \
        .orderBy("_time", "_key").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files in the order of the mix and list where each document lies in them.

    That order is the one of the rows in the files ``docs`` is read from. A null text
    leaves only its end id.
    """
    folder = new_folder(spark)
    file = docs.metadataColumn("_metadata")
    placed = docs.select("doc_id", "text", file["file_name"].alias("file"), file["row_index"].alias("row"))
    return read_documents(write_sequences(placed, default_tokenizer(), folder, order=("file", "row")), folder)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
