"""From raw documents to packed training sequences, in four stages.

1. toxicity: documents that a clause grammar scores as toxic go.
2. similar documents: of each group that shares four fifths of its five-word
   shingles, the document with the smallest id stays.
3. repeated passages: strings of 200 bytes that occur more than once are cut out.
4. packing: what remains is tokenized and packed into sequences of 2048 tokens.

Every stage takes all rows that the one before kept, written to and reread
from Parquet. `run(spark, folder)` applies them to <folder>/documents.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockline.llm import packing, repeats, shingle_join, toxicity
from clockline.llm.components import saved
from clockline.llm.vocabulary import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    grammar = toxicity.fit_grammar(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.without_toxic(docs, grammar)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return shingle_join.one_of_each_group(docs, words=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    kept = repeats.without_repeats(docs, window=200)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048, keep_chunks=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents that remain."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
