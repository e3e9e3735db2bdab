"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from skerry.llm.decontamination import find_contamination
from skerry.llm.extraction import extract_main_text, fit_extractor
from skerry.llm.jaccard import jaccard_groups
from skerry.llm.language import fit_languages, identify_languages
from skerry.llm.layouts import build_synthetic_pages
from skerry.llm.licenses import scan_licenses
from skerry.llm.packing import pack_documents
from skerry.llm.search import quantize, top_k
from skerry.llm.token_counts import count_tokens
from skerry.llm.toxicity import fit_toxicity, score_toxicity
from skerry.llm.vocabularies import vocabulary_path
from skerry.sources.tables import read_table

# Vocabulary file names, relative to TOKENIZER_DIR.
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3
VECTOR_SCALE = 256
QUERY_ID_STRIDE = 50
NEIGHBORS = 5


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_languages(docs.filter(~held_out), vocabulary_path(LANGUAGE_VOCABULARY))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at Jaccard >= 0.9 over three-word shingles."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find copied or re-parameterised benchmark items in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, over-limit flag and character count within the limit."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, vocabulary_path(COUNTING_TOKENIZER), [TOKEN_LIMIT]
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        col("fitting_chars")[0].alias("chars_within_limit"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and token checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER)
    pieces = pack_documents(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, of=4)
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and its most restrictive licence category."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic page layouts."""
    model = fit_extractor(build_synthetic_pages(spark))
    texts = extract_main_text(read_table(spark, data_dir, "pages"), model)
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, find the top five vectors in the full table by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0), NEIGHBORS
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
