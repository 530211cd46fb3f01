"""Every stage of the corpus pipeline on small documents, odd rows among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from mercato.llm import jobs
from mercato.llm.rules import COMMON_WORDS

DRAW = random.Random(5)


def prose(lang: str, count: int = 60) -> str:
    return " ".join(DRAW.choices(COMMON_WORDS[lang], k=count))


@pytest.fixture(scope="module")
def docs(spark):
    jobs.prepare(spark)
    rows = [(i, prose("en" if i % 2 else "de"), "en" if i % 2 else "de", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100, rows[3][1], None, None, 0), (101, None, "en", "s1", 0), (102, "123 !!!", "en", "s1", 0), (103, "", None, None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def test_language_is_set_and_texts_without_one_go(spark, docs):
    found = corpus_pipeline.identify_languages(spark, docs, "")
    assert tuple(found.columns) == corpus_pipeline.COLUMNS
    assert {row["doc_id"]: row["lang"] for row in found.collect()} == {**{i: "en" if i % 2 else "de" for i in range(60)}, 100: "en"}


def test_one_document_of_each_group_of_copies_stays(spark, docs):
    found = corpus_pipeline.drop_near_copies(spark, docs.unionByName(docs.where("doc_id = 7")), "")
    assert sorted(row["doc_id"] for row in found.collect()) == [*range(60), 101, 102, 103]


def test_sources_are_mixed_by_whole_documents(spark, docs):
    found = [row["doc_id"] for row in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert max(map(found.count, found)) == 2 and not {101, 103} & set(found)
    assert sum(1 for i in found if i < 60 and i % 3 == 0) > sum(1 for i in found if i < 60 and i % 3 == 2)


def test_tokens_of_every_row(spark, docs):
    found = {row["doc_id"]: row["token_ids"] for row in corpus_pipeline.encode_texts(spark, docs, "").collect()}
    assert len(found) == 64 and found[101] == found[103] == [] and len(found[5]) >= 60


def test_all_stages_together(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in found} <= set(range(60)) and found
