"""All stages of the corpus pipeline on small invented tables."""

from __future__ import annotations

import random
import re

import corpus_pipeline
import pytest
from metascope.llm import merge_dropout

#: Columns that the operators use inside must survive as columns of the documents.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, row string, which string, text_key string"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(120):
        text = rng.choices(words, k=150)
        rows.append((3 * i, " ".join(text), ["a", "b", None][i % 3]))
        if i % 10 == 0:  # An exact copy and a near one.
            rows.append((3 * i + 1, " ".join(text), "a"))
            rows.append((3 * i + 2, " ".join([*text[:-1], "end"]), "b"))
    rows += [(1000, None, "a"), (1001, "", None), (1002, "too short", "b"), (1003, " ".join(["spam"] * 400), "a"), rows[3], (None, " ".join(rng.choices(words, k=90)), "a")]
    return [(i, text, None, source, None, "c", "r", "w", "k") for i, text, source in rows]


def run_stages(spark, folder: str, rows: list[tuple]) -> list:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(row[0], 1, 0) for row in rows if row[0]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        results.append(docs)
    return results


def test_stages_follow_each_other(spark, scratch_dir, corpus):
    *stages, encoded = run_stages(spark, scratch_dir, corpus)
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    assert all(stage.columns == names for stage in stages)
    good, distinct, far, mixed = ([(row["doc_id"], row["text"]) for row in stage.collect()] for stage in stages)
    whole = [(row[0], row[1]) for row in corpus if len(re.findall(r"\S+", row[1] or "")) >= 10 and "spam" not in row[1]]
    assert sorted(good, key=str) == sorted(whole, key=str)
    assert sorted(text for _, text in distinct) == sorted({text for _, text in whole})
    assert len(far) == 121 and set(far) <= set(distinct)
    assert set(mixed) <= set(far) and len(mixed) > 60
    model = merge_dropout.load_model(merge_dropout.default_model())
    texts = {i: text for i, text in far}
    rows = encoded.collect()
    assert len(rows) == len(mixed) and all(row["lossless"] for row in rows)
    assert all(merge_dropout.decode_pieces(model, merge_dropout.np.array(row["pieces"]), [row["n_pieces"]]) == [texts[row["doc_id"]]] for row in rows)


def test_empty_documents(spark, scratch_dir):
    assert [stage.count() for stage in run_stages(spark, scratch_dir, [])] == [0] * len(corpus_pipeline.STAGES)
