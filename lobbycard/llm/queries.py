"""Auditable reports that apply the corpus operators to the tables in a data directory.

Where an operator returns text or token ids, its report contains their digests instead.
"""

from functools import partial
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from lobbycard.llm.arrays import list_lengths, to_utf8_bytes, to_struct_array
from lobbycard.llm.bpe import BytePairCodec
from lobbycard.llm.exact_dedup import find_exact_duplicates
from lobbycard.llm.fragments import ENCODING_SLAB_BYTES
from lobbycard.llm.frames import select_id_and_text, map_slabs_to_column
from lobbycard.llm.jaccard import find_jaccard_components
from lobbycard.llm.language import fit_languages, identify_languages
from lobbycard.llm.packing import split_into_pieces, pack_pieces
from lobbycard.llm.sharding import document_size, histogram_sort
from lobbycard.llm.substrings import remove_repeats
from lobbycard.llm.tables import read_documents, read_labels, vocabulary_path
from lobbycard.llm.toxicity import fit_toxicity, score_toxicity
from lobbycard.llm.vocabularies import read_rank_file, read_tokenizer_json

NUM_SHARDS = 16
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7
_ROWS_PER_DIGEST_STEP = 256


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. A null id is never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    model = fit_toxicity(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    matched_terms = array_join("terms", " ").alias("matched_terms")
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out, "score", predicted, matched_terms)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards of similar byte size, without shuffling the text."""
    doc_metadata = select_id_and_text(read_documents(spark, data_dir)).select(
        "doc_id",
        document_size().alias("size"),
        crc32("text").alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64("text").alias("text_hash"),
    )
    sharded = histogram_sort(
        doc_metadata, col("text_hash"), col("doc_id"), col("size"), NUM_SHARDS
    )
    return sharded.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate components using a Jaccard threshold of 0.85 on four-word shingles."""
    components = find_jaccard_components(read_documents(spark, data_dir), 4, 0.85)
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated 50-word passages and hash the rest."""
    deduplicated = remove_repeats(
        select_id_and_text(read_documents(spark, data_dir)), 50
    )
    single_spaced = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which member of its exact-duplicate group is kept."""
    duplicates = find_exact_duplicates(read_documents(spark, data_dir))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    filters = fit_languages(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", held_out, "text"), filters).drop(
        "text"
    )


def token_pieces(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Tokenise documents and split them into pieces that each fit in a training sequence."""
    ranks = read_tokenizer_json(vocabulary_path(PACKING_VOCABULARY, vocabulary_dir))
    return split_into_pieces(docs, ranks, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def packing_manifest(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of every document piece."""
    pieces = token_pieces(read_documents(spark, data_dir), vocabulary_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _hex_digests(values: pa.Array) -> pa.Array:
    return pa.array(
        [sha256(value).hexdigest() for value in to_utf8_bytes(values)], pa.string()
    )


def _round_trip_digests(codec: BytePairCodec, texts: pa.Array) -> pa.StructArray:
    encoded, digests = codec.encode_texts(texts), []
    for start in range(0, len(encoded), _ROWS_PER_DIGEST_STEP):
        ids = pa.concat_arrays([encoded.slice(start, _ROWS_PER_DIGEST_STEP)])
        digests.append(
            to_struct_array(
                n_tokens=list_lengths(ids),
                ids_sha256=_hex_digests(
                    pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
                ),
                decoded_sha256=_hex_digests(codec.decode_ids(ids)),
            )
        )
    return pa.concat_arrays(digests)


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    codec = BytePairCodec(
        read_rank_file(vocabulary_path(MULTILINGUAL_VOCABULARY, vocabulary_dir))
    )
    digests = map_slabs_to_column(
        partial(_round_trip_digests, codec),
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        make_valid_utf8("text"),
        slab_bytes=ENCODING_SLAB_BYTES,
    )
    docs = select_id_and_text(read_documents(spark, data_dir))
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")
