"""Queries that apply the corpus operators to the tables in a data directory. Each takes `(spark, data_dir)`.

The directory contains `documents`, `pages`, `labels` and `embeddings`, each as `<name>.parquet`. Vocabularies are read
from the directory set in the TOKENIZER_DIR environment variable. Large output values are reported as digests.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    expr,
    octet_length,
    sha2,
    size,
)

from demandloom.llm.arrays import TOKEN_ID
from demandloom.llm.byte_bpe import BytePairCodec, decode_tokens, encode_texts
from demandloom.llm.exact_dedup import find_exact_duplicates
from demandloom.llm.language_id import identify_languages, train_language_model
from demandloom.llm.license_scan import scan_licenses
from demandloom.llm.near_dedup import find_near_duplicates
from demandloom.llm.neighbour_graph import build_neighbour_graph
from demandloom.llm.neighbour_recall import search_to_recall
from demandloom.llm.packing import pack_documents
from demandloom.llm.secret_scan import (
    scan_secrets,
    generate_synthetic_findings,
    train_secret_filter,
)
from demandloom.llm.subwords import SubwordTokenizer
from demandloom.llm.token_store import read_tokens, write_tokens
from demandloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    apply_lists,
    filter_urls,
    mine_block_rules,
)
from demandloom.workspace import new_scratch_path

URL_LISTS = (
    ListedRule(BLOCK, "net"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)

# Licence names whose mentions are counted separately.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the allowlist and blocklist, falling back to mined rules.

    For rule mining, a page is labelled as blocked if the lists block it or, when no list rule matches, if the label
    with the same id marks it as toxic or low quality.
    """
    pages = load(spark, data_dir, "pages")
    labels_by_page = load(spark, data_dir, "labels").groupBy(
        col("doc_id").alias("page_id")
    )
    page_flags = labels_by_page.agg(
        expr("bool_or(toxic = 1 OR quality = 0) AS flagged")
    )
    pages_with_flags = apply_lists(pages, URL_LISTS).join(page_flags, "page_id", "left")
    labelled = pages_with_flags.withColumn(
        "blocked", coalesce(col("verdict") == BLOCK, "flagged")
    )
    return filter_urls(pages, URL_LISTS, mine_block_rules(labelled))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, with the count and first and last positions of `BASE_PHRASES` matches."""
    scanned = scan_licenses(load(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template.isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode the token ids back to text."""
    codec = BytePairCodec.from_file(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(
        load(spark, data_dir, "documents").select("doc_id", "text"), codec
    )
    return decode_tokens(encoded, codec).select(
        "doc_id",
        (octet_length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files to the shared scratch directory, and read them back."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer = SubwordTokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    write_tokens(load(spark, data_dir, "documents"), output_dir, tokenizer, end_id=2)
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens and return each piece with its checksum and `token_ids`."""
    tokenizer = SubwordTokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    pieces = pack_documents(docs, tokenizer, end_id=1, capacity=4096).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_training_pieces(load(spark, data_dir, "documents")).drop("token_ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates by linking documents whose three-word shingles have a similarity of at least 0.9."""
    return find_near_duplicates(
        load(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify candidate credentials with the random forest, omitting their values. Uses `source` as the file path."""
    classifier = train_secret_filter(generate_synthetic_findings(spark))
    findings = scan_secrets(
        load(spark, data_dir, "documents"), classifier, path_column="source"
    )
    return findings.select(
        "doc_id", "start", "length", "kind", "probability", "is_secret"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, with a recall target of 0.95."""
    embeddings = load(spark, data_dir, "embeddings")
    return search_to_recall(
        build_neighbour_graph(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    ).neighbours


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on all but the 20% `held_out` split."""
    held_out = expr("crc32(binary(string(doc_id))) % 5 <=> 0").alias("held_out")
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id DESC) = 1 AS kept, text_sha256
    FROM (SELECT doc_id, sha256(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')) AS text_sha256
          FROM documents)
    WINDOW copies AS (PARTITION BY text_sha256)"""
