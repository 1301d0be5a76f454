"""Training-data jobs over a folder of tables: (spark, folder) -> DataFrame, one row per document, vector or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockline.llm import chat, html_text, language, middle, near_vectors, packing, pieces, repeats, token_files, topk, toxicity
from clockline.llm.digests import with_ids_crc32
from clockline.llm.vocabulary import tokenizer_file
from clockline.sources.workspace import job_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and read the table back: where each begins, its length and checksum."""
    path = job_folder(spark, "tokens")
    token_files.write_token_table(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return with_ids_crc32(token_files.read_token_table(spark, path), "tokens")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into pieces and back: checksums of ids and decoded texts."""
    model = tokenizer_file("piece_bpe_32k.model")
    return pieces.piece_digests(pieces.encode_pieces(_table(spark, folder, "documents"), model), model)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    placed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048)
    return with_ids_crc32(placed, "ids")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of nearly equal vectors with the same label."""
    return near_vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), least=0.93)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 200 bytes that occur more than once."""
    return repeats.repeat_digests(repeats.repeated_spans(_table(spark, folder, "documents").select("doc_id", "text"), window=200))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a grammar fitted on two of three label folds; the third is held out."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    grammar = toxicity.fit_grammar(documents, _table(spark, folder, "labels"), ~held_out)
    return toxicity.score_toxicity(documents, grammar).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners, by integer inner product, of every fiftieth vector among all others."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by models of four in five documents; the fifth is held out."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    models = language.fit_languages(documents, ~held_out)
    found = language.identify_language(documents, models)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "bits_per_character", "accepted")


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents: checksums of outputs and of the texts restored from them."""
    return middle.example_digests(middle.fill_in_middle(_table(spark, folder, "documents")))
