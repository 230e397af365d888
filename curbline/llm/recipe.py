"""Operator settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from curbline.llm.mixing import Curriculum, Schedule
from curbline.llm.packing import pack_documents

SEQUENCE_LENGTH = 4096
END_ID = 2
TOXICITY_THRESHOLD = 0.7

# Assigned to sources round-robin: decay, late ramp-up and midway peak, with mean weights 3, 1 and 2.
CURRICULUM = Curriculum(
    (
        Schedule.through(4, 2),
        Schedule.through(0.5, 0.5, 2.5),
        Schedule.through(1, 3, 1),
    ),
    volume=1.5,
    max_epochs=2,
)

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held outside the executor heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")


def get_tokenizer_path() -> str:
    """Return the path of the tokenizer file used for packing, under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents and return the pieces with their token ids and an ``ids_crc32`` checksum."""
    limit_arrow_batch_size(docs.sparkSession)
    pieces = pack_documents(docs, get_tokenizer_path(), END_ID, SEQUENCE_LENGTH)
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
