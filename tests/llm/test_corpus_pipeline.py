import random

import pytest

import corpus_pipeline
from pricelens.llm.queries import read_table
from pricelens.sources.scratch import materialize
from tests.llm.corpus import replace_random_words, generate_words, sort_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = " ".join(generate_words(30, 1))


@pytest.fixture
def folder_with(table, tmp_path):
    def write_tables(rows):
        table(rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        table([(1, BENCHMARK_QUESTION)], "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_produces_expected_documents(spark, folder_with):
    article = generate_words(200, 2)
    boilerplate = "all\nrights\nreserved"
    texts = {
        1: " ".join(article),
        2: f"first\n{boilerplate}",
        3: f"second\n{boilerplate}",
        None: "no id",
        4: "12 34",
        5: None,
        6: boilerplate,
        7: " ".join(replace_random_words(article, 2, 1)),
        8: f"it asks {BENCHMARK_QUESTION}",
    }
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    folder = folder_with([*rows, rows[0]])
    docs_df = read_table(spark, folder, "documents")
    input_dtypes = docs_df.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(4, 5), (6,), (7,), (8,)]
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == input_dtypes and {
            row.doc_id for row in docs_df.collect()
        } == set(texts)
    assert docs_df.where("doc_id = 3").select("text", "n_chars", "lines").collect() == [
        ("second", 6, "extra")
    ]
    segments = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    assert len(segments) == len(texts) and {
        segment.doc_id for segment in segments
    } == set(texts)


def test_language_filter_keeps_unlabeled_corpus(spark, table):
    docs_df = table(
        [(1, "plain words", None, "a", 11), (2, None, "en", None, None)],
        DOCUMENT_SCHEMA,
    )
    assert (
        corpus_pipeline.keep_identified_languages(spark, docs_df, "").collect()
        == docs_df.collect()
    )


@pytest.mark.parametrize(
    "name", ["line_dedup", "near_duplicates", "decontamination", "packing"]
)
def test_downstream_stages_keep_rows_with_null_or_blank_text(spark, folder_with, name):
    rows = [
        (None,) * 5,
        *[(1, "", None, None, 0)] * 2,
        (2, " \n\n\n", "en", "a", 4),
        (3, None, "en", "a", None),
    ]
    folder = folder_with(rows)
    docs_df = read_table(spark, folder, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    columns = ["doc_id"] if name == "packing" else docs_df.columns
    assert sort_rows(result_df.select(columns).collect()) == sort_rows(
        docs_df.select(columns).collect()
    )


def test_empty_corpus_returns_no_rows(spark, folder_with):
    assert corpus_pipeline.run(spark, folder_with([])).count() == 0


def test_passage_dedup_drops_near_duplicate_entirely(spark, table):
    def wrap_lines(words):
        return "\n".join(
            " ".join(words[start : start + 15]) for start in range(0, len(words), 15)
        )

    article = generate_words(300, 3)
    texts = [
        wrap_lines(article),
        wrap_lines(replace_random_words(article, 1, 1)),
        wrap_lines(article[:60] + generate_words(200, 4)),
    ]
    docs_df = table(
        [(doc_id, text, "en", "a", len(text)) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.remove_repeated_passages(
            spark, docs_df, ""
        ).collect()
    ) == [0, 2]


def test_pipeline_handles_supplied_corpus_with_long_document(
    spark, corpus_folder, corpus, tmp_path
):
    session = spark.newSession()
    docs_df = read_table(spark, corpus_folder, "documents")
    english_words = " ".join(
        row.text for row in docs_df.where("lang = 'en'").collect()
    ).split()
    text = " ".join(random.Random(1).choices(english_words, k=100_000))
    long_doc_df = spark.createDataFrame(
        [(-1, text, "en", "a", len(text))], DOCUMENT_SCHEMA
    )
    docs_df.unionByName(long_doc_df).write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, corpus_folder, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    segments = corpus_pipeline.run(session, str(tmp_path)).drop("ids").collect()
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
    retained_ids = {segment.doc_id for segment in segments}
    texts = [text for doc_id, text in corpus if doc_id in retained_ids]
    assert 0.7 * len(corpus) < len(texts) == len(set(texts)) < len(corpus)
    assert sum(segment.length for segment in segments if segment.doc_id == -1) > 100_000
    assert max(segment.offset + segment.length for segment in segments) == 2048
