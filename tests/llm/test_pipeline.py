import pytest

import corpus_pipeline
from foliolake.llm import stages
from foliolake.scratch import materialize
from tests.llm.builders import replace_random_words, create_df, sort_rows, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_clean_text(seed, n_words=150):
    return f"{generate_text(seed, n_words).capitalize()}."


def write_corpus(spark, output_dir, docs, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in docs
    ]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    item = generate_text(500, 30)
    # The low-quality documents and the email address are synthetic.
    low_quality_docs = [
        (n, generate_text(n, 150).upper().replace(" ", "$$$ ")) for n in range(40, 60)
    ]
    docs = [
        *((n, generate_clean_text(n)) for n in range(40)),
        *low_quality_docs,
        (60, None),
        (61, ""),
        (70, generate_clean_text(1)),
        (71, replace_random_words(generate_clean_text(2), 0, 1)),
        (3, generate_clean_text(3)),
        (80, f"{generate_clean_text(80)} {replace_random_words(item, 0, 2)}."),
        (90, f"{generate_clean_text(90)} kalo@mail.example kalo."),
        (91, "\n".join(generate_clean_text(n) for n in range(1_000, 2_000))),
        (None, generate_clean_text(92)),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        docs,
        [(n, int(n < 40)) for n in range(60)],
        [(1, item), (2, None)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, expected = docs_df.dtypes, list(docs)
    affected_ids = {
        "quality": range(40, 62),
        "near_duplicates": (70, 71, 3),
        "decontamination": (80,),
        "personal_data": (90,),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in affected_ids[name]:
            expected.remove((doc_id, dict(docs)[doc_id]))
        expected += [(90, f"{generate_clean_text(90)} <EMAIL> kalo.")] * (
            name == "personal_data"
        )
        assert docs_df.dtypes == input_dtypes
        assert sort_rows(docs_df.select("doc_id", "text").collect()) == sort_rows(
            expected
        )
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert sort_rows((row.doc_id, row.ends[-1]) for row in encoded) == sort_rows(
        (n, len(text)) for n, text in expected
    )


def test_deduplicates_rows_with_same_id_and_non_null_text(spark):
    rows = [
        (1, generate_clean_text(1), "a"),
        (1, generate_clean_text(1), "b"),
        (2, None, "a"),
        (2, None, "a"),
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, source string")
    assert sorted(
        row.doc_id for row in stages.drop_near_duplicates(docs_df).collect()
    ) == [1, 2, 2]


@pytest.mark.parametrize(
    "texts", [[], [(1, generate_clean_text(1)), (2, generate_clean_text(1)), (3, None)]]
)
def test_run_without_labels_or_benchmark(spark, tmp_path, texts):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, [], []))
    assert [row.doc_id for row in result_df.collect()] == [
        doc_id for doc_id, _ in texts[:1]
    ]
