"""Queries that run the corpus operators on a dataset directory's tables with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm import (
    bpe,
    embedding_dedup,
    html_extraction,
    language_id,
    packing,
    simhash_dedup,
    substring_dedup,
    top_k,
    training_order,
)
from tillmart.llm.corpus import read_table
from tillmart.llm.page_layouts import generate_synthetic_pages
from tillmart.llm.tokens import ID_TYPE, tokenizer_path
from tillmart.sources.storage import materialize, make_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

PACKED_SEQUENCE_LENGTH = 4096
PACKED_EOS_TOKEN_ID = 1


def training_shards(spark: SparkSession, dataset: str) -> DataFrame:
    """Export all documents as shuffled token shards, read them back and return each slot with its record checksum."""
    export_dir = f"{make_scratch_folder(spark, 'training-order')}/export"
    docs = read_table(spark, dataset, "documents")
    training_order.write_shards(
        docs, export_dir, tokenizer_path(BYTE_VOCABULARY), key="epoch-0"
    )
    records = training_order.read_shards(spark, export_dir)
    records = records.select(
        "slot", "shard", "byte_offset", F.crc32("token_ids").alias("ids_crc32")
    )
    return records.join(training_order.read_index(spark, export_dir), "slot")


def embedding_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at cosine similarity >= 0.93."""
    return embedding_dedup.find_near_duplicate_groups(
        read_table(spark, dataset, "embeddings"), min_cosine=0.93
    )


def simhash_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate group at Hamming distance <= 4."""
    groups = simhash_dedup.near_duplicate_groups(
        read_table(spark, dataset, "documents"), shingle_words=4, max_bits=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract each page's main text with a model trained on 1200 synthetic and up to 200 markup-labelled pages."""
    pages = read_table(spark, dataset, "pages")
    markup_labelled = html_extraction.label_from_markup(
        html_extraction.sample_pages(pages, 200)
    )
    training_pages = materialize(
        generate_synthetic_pages(spark, 1200).union(markup_labelled), "labelled-pages"
    )
    extracted = html_extraction.extract(pages, html_extraction.train(training_pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector by inner product, after quantizing to integers."""
    vectors = materialize(
        top_k.quantize(read_table(spark, dataset, "embeddings"), scale=256), "codes"
    )
    return top_k.search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into chunks for packing and add a checksum of each chunk's token ids."""
    chunks = packing.split_into_chunks(
        docs,
        tokenizer_path(WORD_VOCABULARY),
        PACKED_SEQUENCE_LENGTH,
        PACKED_EOS_TOKEN_ID,
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def packed_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens and return each chunk's sequence id and offset."""
    return packing.pack(
        packed_pieces(read_table(spark, dataset, "documents")).drop("token_ids"),
        PACKED_SEQUENCE_LENGTH,
    )


def document_languages(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, dataset, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 5 <=> 0 AS held_out"
    )
    predictions = language_id.identify_language(
        docs, language_id.train(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def bpe_round_trip(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read_table(spark, dataset, "documents"), tokenizer_path(BYTE_VOCABULARY)
    )
    return round_tripped.selectExpr(
        "doc_id",
        f"length(token_ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and return per-document removal statistics."""
    docs = substring_dedup.remove_duplicate_substrings(
        read_table(spark, dataset, "documents").select("doc_id", "text"), 50
    )
    return docs.selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
