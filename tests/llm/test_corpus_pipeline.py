import random

import pytest

import corpus_pipeline
from somasift.llm.tasks import store
from tests.llm.support import collect_by_id, make_documents_df, generate_words
from tests.support import make_df

# A made-up word that stands in for an insult.
TOXIC_WORD = "grumblewort"


@pytest.fixture
def folder(spark, tmp_path):
    def write_tables(docs, labels, items):
        make_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
        make_df(spark, "doc_id long, toxic int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        benchmark_df = make_df(spark, "item_id long, text string", items)
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_drops_only_the_expected_rows(spark, folder):
    rng = random.Random(15)

    def generate_text(length=60):
        return " ".join(generate_words(rng, length, vocabulary=400))

    benchmark_text = generate_text(20)
    clean = [(n, generate_text()) for n in range(200)]
    toxic = [
        (n, f"{generate_text(20)} {TOXIC_WORD} {generate_text(20)} {TOXIC_WORD}")
        for n in range(200, 250)
    ]
    duplicates = [(300, clean[0][1]), (None, clean[1][1]), clean[2], (302, "")]
    others = [
        (301, None),
        (400, f"{clean[3][1]} more"),
        (500, f"{generate_text()} {benchmark_text}"),
    ]
    others.append((600, generate_text(100_000)))
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic[:45]]
    data_dir = folder(
        clean + toxic + duplicates + others, labels, [(1, benchmark_text)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, encode) = corpus_pipeline.STAGES
    dropped_ids = []
    for _, stage in filters:
        filtered_df = store(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id", "text").exceptAll(
            filtered_df.select("doc_id", "text")
        )
        dropped_ids.append({row.doc_id for row in dropped_df.collect()})
        docs_df = filtered_df
    assert dropped_ids == [set(range(200, 250)), {300, None, 2, 302}, {400}, {500}]
    round_trip_by_id = collect_by_id(encode(spark, docs_df, data_dir), "round_trip")
    assert round_trip_by_id == dict.fromkeys([*range(200), 301, 600], True)


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [], [])).count() == 0
