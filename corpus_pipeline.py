"""Pipeline that turns a raw corpus into packed training sequences. Part of ``lobbycard.llm``.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
When run as a script, it takes a data directory and a new output directory for the packed chunks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from lobbycard.files import create_scratch_folder, scratch_step
from lobbycard.llm.exact_dedup import drop_exact_duplicates
from lobbycard.llm.frames import unnest_columns, nest_columns
from lobbycard.llm.jaccard import drop_near_duplicates
from lobbycard.llm.language import drop_unidentified, fit_languages
from lobbycard.llm.packing import pack_pieces
from lobbycard.llm.queries import SEQUENCE_TOKENS, token_pieces
from lobbycard.llm.substrings import remove_repeats
from lobbycard.llm.tables import read_documents
from lobbycard.operators.measured import write_measured
from lobbycard.session import build_session

# Most n-grams in prose match its language profile; text in another script matches few.
MIN_LANGUAGE_SCORE = 0.2


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Language profiles are fitted on labelled rows. Without labels, all texts with letters are kept.
    """
    return drop_unidentified(docs, fit_languages(docs), MIN_LANGUAGE_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Uses a Jaccard threshold of 0.8 on five-word shingles. Rows with no words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id.

    Updates ``n_chars`` and drops documents that lose every word. Rows with nothing removed,
    including those that had no words, are unchanged.
    """
    deduped_df = remove_repeats(
        nest_columns(docs, col("doc_id"), col("text")), window=50
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = expr("if(n_removed = 0, given.n_chars, length(text))")
    return unnest_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"), **updates
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into sequences. Null text is treated as empty."""
    packed_df = pack_pieces(token_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each stage's output is written to the shared directory and deleted once the next is written.
    """
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_step(spark):
            docs = write_measured(stage(spark, docs, sf_dir), folder.path).frame
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
