"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpora import random_words, with_conflicting_columns
from tillscope.llm.corpus import read_table
from tillscope.plans.lineage import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts() -> dict[str, str | None]:
    rng = Random(0)
    long_body, short_body, benchmark_item, filler = (
        random_words(rng, count) for count in (300, 40, 30, 30_000)
    )
    return {
        "clean": " ".join(long_body) + "\nShare this page",
        "with a footer": " ".join(short_body) + "\nShare this page",
        "toxic": "you 1d10t, you m0r0n",
        "copy": " ".join(short_body),
        "near copy": " ".join(["new", *long_body[1:-1], "last", "end"]),
        "leak": " ".join(benchmark_item[15:] + filler + benchmark_item[:15]),
        "empty": "",
        "null": None,
        "item": " ".join(benchmark_item),
    }


def write_tables(
    spark, data_dir, doc_rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(doc_rows, DOCUMENT_SCHEMA)
        ),
        "labels": spark.createDataFrame([(0, 0), (1, None)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(benchmark_rows, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, texts, tmp_path):
    rows = [
        (n, text, None, name, len(text or ""))
        for n, (name, text) in enumerate(texts.items())
    ]
    data_dir = write_tables(
        spark, tmp_path, [*rows[:-1], rows[0]], [(1, texts["item"])]
    )
    docs = read_table(spark, data_dir, "documents")
    removed = []
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered = materialize(stage(spark, docs, data_dir))
        assert filtered.dtypes == docs.dtypes
        removed += docs.select("source").subtract(filtered.select("source")).collect()
        docs = filtered
    assert removed == [("toxic",), ("copy",), ("near copy",), ("leak",)]
    without_footer = texts["with a footer"].splitlines()[0]
    assert docs.filter("doc_id = 1").select("text", "n_chars").head() == (
        without_footer,
        len(without_footer),
    )

    tokens = sorted(tokenize(spark, docs, data_dir).collect())
    assert [row.doc_id for row in tokens] == [0, 0, 1, 6, 7]
    assert [row.n_tokens > 0 for row in tokens] == [True, True, True, False, False]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
