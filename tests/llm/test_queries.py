"""Test the report queries against the sample corpus and an empty corpus."""

import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken

from lobbycard.llm import queries, queries_sql
from lobbycard.llm.tables import read_documents, read_labels, vocabulary_path
from lobbycard.llm.vocabularies import SPLIT_PATTERN, read_rank_file
from tests.support import assert_same_rows, read_dicts

REFERENCE_SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES_SQL,
    queries.near_copy_components: queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
}


@pytest.mark.parametrize("report", REFERENCE_SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, medium_dir, report):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").to_view("documents")
        expected = conn.sql(REFERENCE_SQL_BY_QUERY[report]).to_arrow_table()
    result_df = report(spark, medium_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_toxicity_recall_on_held_out_set(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir).filter("held_out")
    rows = scores_df.join(read_labels(spark, medium_dir), "doc_id").collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 3 == 1 for row in rows)
    for label, min_recall in ((1, 0.7), (0, 0.97)):
        is_correct = [row.predicted == label for row in rows if row.toxic == label]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_language_accuracy_on_held_out_set(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).filter("held_out")
    rows = predictions_df.join(read_documents(spark, medium_dir), "doc_id").collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 4 == 2 for row in rows)
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows) > 0


def test_shard_manifest_covers_every_document(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_dicts(small_dir, "documents")
    }
    manifest_df = queries.shard_manifest(spark, small_dir)
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw), "bytes", None)
        for doc_id, raw in texts.items()
    ]
    assert_same_rows(manifest_df.drop("shard", "slot"), expected)
    assert_same_rows(manifest_df.select("shard").distinct(), zip(range(16)))


def test_packing_wastes_under_one_percent(spark, medium_dir):
    manifest_df = queries.packing_manifest(spark, medium_dir)
    assert (
        manifest_df.selectExpr("sum(length) / count(DISTINCT sequence_id)").first()[0]
        > 0.99 * 1024
    )


def test_token_digests_match_tiktoken(spark, small_dir):
    ranks = read_rank_file(vocabulary_path(queries.MULTILINGUAL_VOCABULARY))
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for row in read_dicts(small_dir, "documents"):
        ids = reference.encode_ordinary(row["text"])
        ids_csv = ",".join(map(str, ids))
        digests = (sha256(text.encode()).hexdigest() for text in (ids_csv, row["text"]))
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, small_dir), expected)


@pytest.mark.parametrize(
    "report",
    [
        *REFERENCE_SQL_BY_QUERY,
        queries.toxicity_scores,
        queries.shard_manifest,
        queries.document_languages,
        queries.packing_manifest,
        queries.token_round_trip,
    ],
)
def test_empty_corpus_produces_empty_report(spark, small_dir, tmp_path, report):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), tmp_path / name
        )
    assert report(spark, str(tmp_path)).collect() == []
