import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import LONG_TEXT, make_random_words, with_conflicting_columns
from tests.support import frame, to_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_is_applied_and_preserves_clean_rows(spark, tmp_path):
    duplicate, prefix_a, passage, prefix_b, null_id_text = (
        " ".join(make_random_words(seed, 100)) for seed in range(5)
    )
    texts = [
        *enumerate(
            [
                None,
                "",
                "1234 !!",
                duplicate,
                duplicate,
                f"{duplicate} and more",
                f"{prefix_a} {passage}",
            ]
        ),
        *[(7, f"{prefix_b}\n{passage}")] * 2,
        (8, " ".join(passage.split()[:60])),
        (9, LONG_TEXT),
        (None, null_id_text),
    ]
    rows = [
        (doc_id, text, None if doc_id == 6 else "w", None, len(text or ""))
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(frame(spark, SCHEMA, rows))
    schema, outputs = docs_df.schema, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        stage(spark, docs_df, "").write.parquet(str(tmp_path / name))
        docs_df = outputs[name] = spark.read.parquet(str(tmp_path / name))

    def get_doc_ids(stage_name):
        return [
            doc_id for (doc_id,) in to_sorted_rows(outputs[stage_name].select("doc_id"))
        ]

    assert get_doc_ids("language_id") == [None, 3, 4, 5, 6, 7, 7, 8, 9]
    assert get_doc_ids("exact_dedup") == [None, 4, 5, 6, 7, 8, 9]
    assert get_doc_ids("near_dedup") == [None, 4, 6, 7, 8, 9]
    expected = [
        (None, null_id_text),
        (4, duplicate),
        (6, f"{prefix_a} {passage}"),
        (7, prefix_b),
        (9, LONG_TEXT),
    ]
    deduped_df = outputs["substring_dedup"].select("doc_id", "text", "n_chars", "spans")
    assert to_sorted_rows(deduped_df) == [
        (doc_id, text, len(text), "mine") for doc_id, text in expected
    ]
    assert set(get_doc_ids("packing")) == dict(expected).keys()


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    empty_table = pq.read_schema(f"{small_dir}/documents.parquet").empty_table()
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
