"""The operators applied to whole tables: one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.bpe import encode_texts
from vitalspark.llm.contamination import find_items
from vitalspark.llm.language_id import identify_languages
from vitalspark.llm.licenses import scan_licenses
from vitalspark.llm.near_duplicates import group_near_duplicates
from vitalspark.llm.neighbours import nearest_neighbours
from vitalspark.llm.repeats import remove_repeats
from vitalspark.llm.token_alignment import align_tokenizers
from vitalspark.llm.token_counts import count_tokens
from vitalspark.llm.toxicity import score_toxicity
from vitalspark.llm.warc import read_archives, write_archives
from vitalspark.session import job_folder, read_table


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Size of every document, bytes and runs removed as repeats, and a digest of what is left."""
    found = remove_repeats(read_table(spark, tables, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r.end - r.start)
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Ten nearest vectors of every hundredth one, among all others."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return encode_texts(read_table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    pages = read_table(spark, tables, "pages")
    folder = job_folder(spark, "archives")
    write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, folder).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "problem",
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(read_table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return group_near_duplicates(read_table(spark, tables, "documents"), words=2)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    documents, labels = (read_table(spark, tables, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(documents, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    documents = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(documents, documents.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def aligned_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    return align_tokenizers(read_table(spark, tables, "documents"))
