"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``,
including any extra columns. Empty input produces empty output; each stage documents how it handles
nulls, ties and duplicate rows.
"""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from skerry.llm import queries
from skerry.llm.decontamination import decontaminate
from skerry.llm.jaccard import drop_near_duplicates
from skerry.llm.language import fit_languages, filter_identified_languages
from skerry.llm.packing import pack_documents
from skerry.llm.secrets import redact_secrets
from skerry.llm.vocabularies import vocabulary_path
from skerry.plans.scratch import scratch_folder, scratch_scope
from skerry.sources.tables import read_table

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to use small Arrow batches, unless the session already sets a size.

    A running task holds several copies of a batch off-heap, and Spark's default is 64 MB.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop texts that match no language.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` and
    duplicate rows are classified by their text like any other row.
    """
    return filter_identified_languages(
        docs, fit_languages(docs, vocabulary_path(queries.LANGUAGE_VOCABULARY))
    )


@in_small_batches
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Identical rows are deduplicated. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in ``text`` and update ``n_chars``. All rows are kept, including nulls."""
    redacted = redact_secrets(docs, vocabulary_path(queries.SECRET_VOCABULARY))
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", coalesce(length, "n_chars"))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all documents, returning one row per document chunk.

    A null text is encoded as just the end-of-document token.
    """
    tokenizer_path = vocabulary_path(queries.PACKING_TOKENIZER)
    return pack_documents(
        docs, tokenizer_path, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor does not recompute earlier stages. It is deleted once the next stage ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(folder.path)
        logger.info("stage %s is written to %s", name, folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs
