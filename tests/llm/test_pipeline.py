"""The stages from raw documents to packed sequences, on made-up documents and labels."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(doc_id, text):
    return doc_id, text, "en", "made up", None if text is None else len(text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Sixty labelled documents, good ones in plain words, and some without labels or ids."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [made_up(i, f"plain words of prose about topic{i} and place{i * 7} " * 3 if i % 2 else f"### $$$ !! {i} %% " * 5)
            for i in range(60)]
    rows += [made_up(100, rows[1][1]), made_up(None, "plain words of prose without any id"),
             made_up(101, "plain words of prose, write to made.up@example.com about prose"),
             made_up(102, "### $$$ !! %% $$$ ###"), made_up(103, "plain words of prose " * 3000)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_good_documents_are_packed_once(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == {*range(1, 60, 2), None, 101, 103}
    assert sum(r.doc_id == 103 for r in rows) > 1
    for doc_id in (1, 101, None):
        assert sum(r.doc_id == doc_id for r in rows) == 1


def test_stages_keep_columns_and_take_odd_rows(spark, folder):
    docs = spark.createDataFrame(
        [made_up(1, None), made_up(2, ""), made_up(None, "mail made.up@example.com"), made_up(3, "plain words")], COLUMNS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.names == docs.schema.names
        assert stage(spark, docs.where("false"), folder).count() == 0
    masked = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, folder).collect()}
    assert masked[1].text is None and masked[1].n_chars is None and masked[2].text == ""
    assert "example" not in masked[None].text and masked[None].n_chars == len(masked[None].text)
    assert corpus_pipeline.mask_personal_data(spark, docs.select("doc_id", "text"), folder).count() == 4
    assert {r.doc_id: r.length for r in corpus_pipeline.pack_sequences(spark, docs, folder).collect()}[1] == 1
