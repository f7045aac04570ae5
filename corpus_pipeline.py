"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heldout.llm.exact_copies import drop_exact_copies
from heldout.llm.language import known_language_only
from heldout.llm.mixing import mix_sources
from heldout.llm.near_copies import drop_near_copies
from heldout.llm.packing import pack_documents
from heldout.session import RunFolder
from heldout.sources.tables import read_table


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stage(operator: Callable[[SparkSession, DataFrame], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that applies ``operator`` to the rows that the stage before it kept."""
    def apply(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        # Texts are long: batches of fewer rows keep the Python workers small.
        spark.conf.set(BATCH_ROWS, "1000")
        return operator(spark, docs)

    return apply


STAGES = [
    ("known_language", stage(known_language_only)),
    ("exact_copies", stage(drop_exact_copies)),
    ("near_copies", stage(drop_near_copies)),
    ("mixing", stage(mix_sources)),
    ("packing", stage(pack_documents)),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``: the packed pieces of what they keep."""
    folder, docs = RunFolder(spark, "corpus_pipeline"), read_table(spark, data_dir, "documents")
    before = spark.conf.get(BATCH_ROWS)
    try:
        for name, apply in STAGES:
            docs = folder.table(apply(spark, docs, data_dir), name)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return docs
