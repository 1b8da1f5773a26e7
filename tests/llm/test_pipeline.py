"""Tests that each pipeline stage drops exactly the expected rows. All toxic text is synthetic."""

import pytest

import corpus_pipeline
from paystrata.operators.reuse import materialize
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
ALPHABETS = {"first": "abcdefghij", "second": "qrstuvwxyz"}


def write_inputs(spark, input_dir, rows, labels):
    documents(spark, rows).write.parquet(str(input_dir / "documents.parquet"))
    make_df(spark, LABEL_SCHEMA, labels).write.parquet(
        str(input_dir / "labels.parquet")
    )
    return str(input_dir)


def test_each_stage_handles_injected_cases_and_preserves_schema(
    spark, tmp_path, plain_ids
):
    def make_clean_row(doc_id):
        lang = "second" if doc_id % 4 == 0 else "first"
        return (
            doc_id,
            generate_text(60, doc_id, ALPHABETS[lang]),
            lang,
            "small" if doc_id % 5 == 0 else "large",
        )

    def make_suffixed_row(doc_id, original_id, suffix):
        return (
            doc_id,
            f"{make_clean_row(original_id)[1]} {suffix}",
            *make_clean_row(original_id)[2:],
        )

    rows = [
        *map(make_clean_row, range(300)),
        make_clean_row(7),
        (300, generate_text(3000, 300, ALPHABETS["first"])),
    ]
    unknown_language_rows = [
        (400, None, "first"),
        (401, "", None),
        (402, "12 + 34", "second"),
    ]
    toxic_rows = [
        make_suffixed_row(doc_id, doc_id, "blockhead") for doc_id in range(500, 540)
    ]
    duplicate_rows = [
        make_suffixed_row(600, 1, ""),
        make_suffixed_row(601, 1, "abc"),
        (None, *make_clean_row(2)[1:]),
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(150)] + [
        (doc_id, None, 1) for doc_id in range(500, 530)
    ]
    input_dir = write_inputs(
        spark,
        tmp_path,
        [*rows, *unknown_language_rows, *toxic_rows, *duplicate_rows],
        labels,
    )

    results = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(materialize(run_stage(spark, results[-1], input_dir)))
    ids = [
        {doc_id for (doc_id,) in result.select("doc_id").collect()}
        for result in results
    ]
    for before, after, injected_rows in zip(
        ids, ids[1:], (unknown_language_rows, toxic_rows, duplicate_rows)
    ):
        assert before - after == {row[0] for row in injected_rows}
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert [result.where("doc_id = 7").count() for result in results[:4]] == [
        2,
        2,
        2,
        1,
    ]

    mixed_pdf = results[4].toPandas()
    assert (mixed_pdf.source == "small").mean() == pytest.approx(1 / 3, abs=0.07)
    assert (mixed_pdf.lang == "second").mean() > 0.33
    assert ids[5] == ids[4] < ids[3]
    total_tokens = sum(len(plain_ids(text)) + 1 for text in mixed_pdf.text)
    assert collect_sorted_rows(results[5].groupBy().sum("length")) == [(total_tokens,)]


@pytest.mark.parametrize(
    ("sizes", "share", "leeway"),
    [((500, 500), 1, 0), ((800, 200), 0.6, 0.03), ((500, 499, 1), 0.98, 0.02)],
)
def test_mixing_retains_as_many_rows_as_targets_allow(
    spark, tmp_path, sizes, share, leeway
):
    sources = [f"source {i}" for i, size in enumerate(sizes) for _ in range(size)]
    rows = [
        (doc_id, f"text {doc_id}", "first", source)
        for doc_id, source in enumerate(sources)
    ]
    input_dir = write_inputs(spark, tmp_path, rows, [(0, 1, 0)])
    mixed_df = corpus_pipeline.mix_sources(spark, documents(spark, rows), input_dir)
    assert mixed_df.count() / len(rows) == pytest.approx(share, abs=leeway)


def test_stage_releases_driver_jvm_memory(spark, tmp_path, monkeypatch):
    original_release = corpus_pipeline.release_driver_memory
    results = []
    monkeypatch.setattr(
        corpus_pipeline,
        "release_driver_memory",
        lambda session: results.append(original_release(session)),
    )
    corpus_pipeline.keep_known_languages(spark, documents(spark, []), str(tmp_path))
    assert results == [True]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).collect()
        == []
    )
