"""Readers for the corpus tables in a data directory, and vocabulary path resolution."""

import os

from pyspark.sql import DataFrame, SparkSession

from lobbycard.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and any extras."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, and 0/1 ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
