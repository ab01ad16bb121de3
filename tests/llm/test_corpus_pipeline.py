"""The stages of the corpus pipeline, alone on made-up documents and together on a folder with odd rows."""

import os

import corpus_pipeline
import pytest

PROSE = " ".join(f"word{n} is number {n * 7} of this made-up text" for n in range(30))
PASSAGE = "the quick auburn fox carries eleven letters across a frozen lake before dawn"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([("item", PASSAGE)], "item_id string, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def kept(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_repeated_lines_go_and_other_documents_stay(spark, data_dir):
    line = "a line that two of the made-up documents have in common"
    docs = documents(spark, [f"{line}\nfirst", f"second\n{line}", line, None, "", " "])
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, data_dir)
    assert cut.columns == docs.columns
    assert kept(cut) == {0: f"{line}\nfirst", 1: "second\n", 3: None, 4: "", 5: " "}


def test_one_document_of_near_copies_stays(spark, data_dir):
    docs = documents(spark, [PROSE, PROSE + " end", PROSE, None, None, "", "something else entirely"])
    assert set(kept(corpus_pipeline.drop_near_duplicates(spark, docs, data_dir))) == {0, 3, 4, 5, 6}


def test_documents_with_benchmark_text_go(spark, data_dir):
    docs = documents(spark, [PROSE, f"{PROSE} {PASSAGE.upper()} {PROSE}", None, ""])
    assert set(kept(corpus_pipeline.drop_benchmark_text(spark, docs, data_dir))) == {0, 2, 3}


def test_whole_pipeline_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    result = corpus_pipeline.run(spark, folder)
    assert result.columns[:len(docs.columns)] == docs.columns and len(result.columns) > len(docs.columns)
    ids = [r["doc_id"] for r in result.select("doc_id").collect()]
    assert ids and len(ids) == len(set(ids))
    assert set(ids) <= {r["doc_id"] for r in docs.select("doc_id").collect()}
