"""Stages of the corpus pipeline, on small made-up documents."""

import pytest

import corpus_pipeline


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    def text(word, end=""):
        return " ".join(f"{word}{i}" for i in range(400)) + end

    rows = [
        (None, text("a")), (None, text("b")), (None, text("c")), (None, text("c")),
        (1, text("d")), (1, text("e")), (2, text("e", " end")), (None, text("e")),
        (3, text("f")), (3, text("f", " end")), (3, text("g")), (4, None), (5, text("h")),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    near = [r for r in kept if r in (rows[8], rows[9])]
    assert len(near) == 1
    expected = [rows[i] for i in (0, 1, 2, 4, 5, 10, 11, 12)] + near
    assert sorted(kept, key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with columns named like those that the stages use, repeated
    rows, an id with two texts, missing values and a very long text."""
    good = [f"Made up story {i}: the fox ran {i * i} miles over hill {i % 9} and slept. It woke at {i % 12} and ate." for i in range(200)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(good)] + [(i, "$$$ WIN " * (3 + i % 40), "s0") for i in range(200, 260)]
    rows += [(5, good[5], "s2"), (5, "another text with that id, which is quite long. It goes on.", None), (None, None, None), (None, "", "s1"), (900, "la " * 50_000, "s1")]
    base = str(tmp_path_factory.mktemp("docs"))
    kind = "doc_id long, text string, source string, lang string, n_chars long, _hash int, _copy int, _times int, _id int, text_hash int, times int"
    spark.createDataFrame([(*r, "en", len(r[1] or ""), 1, 2, 3, 4, 5, 6) for r in rows], kind).write.parquet(f"{base}/documents.parquet")
    labels = [(i, int(i < 200)) for i in range(0, 260, 2)] + [(None, 1), (4, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    return base


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_keeps_columns_and_takes_odd_rows(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stage(spark, docs, folder)
    others = [c for c in docs.columns if c != "text"]
    assert [c for c in out.columns if c in docs.columns] == (others if stage is corpus_pipeline.encode else docs.columns)
    assert out.select("_hash", "_copy", "_times", "_id", "text_hash", "times").distinct().collect() == [(1, 2, 3, 4, 5, 6)]
    ids = [r.doc_id for r in out.collect()]
    if stage is corpus_pipeline.drop_low_quality:
        assert len([i for i in ids if i is not None and i < 200]) >= 195 and len([i for i in ids if i in range(200, 260)]) <= 3
    if stage is corpus_pipeline.redact_personal_data or stage is corpus_pipeline.encode:
        assert len(ids) == docs.count()
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_pipeline_runs_from_documents_to_pieces(spark, folder):
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.where("round_trip and n_pieces > 0").count() > 150
    assert encoded.where("doc_id between 200 and 259").count() <= 6
