"""Every corpus operator on rows that real tables hold now and then, and on an empty table."""

import os

import pytest

from catalogflow.llm import (
    bpe,
    decontaminate,
    license_scan,
    pii,
    quality_model,
    quality_rules,
    repeats,
    sharding,
    simhash,
    toxicity,
)

# The last columns clash with names that operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, hash long, kept boolean, places string"
PROSE = "One two three four five six seven eight nine ten. " * 4
ROWS = [
    (1, "", "en", "a", 0), (2, None, None, "a", None), (None, PROSE, "en", None, 1), (None, "other words", "en", None, 1),
    (3, PROSE, "en", "a", 1), (3, PROSE, "en", "a", 1), (4, "x" * 300_000, "en", "b", 1), (5, "a b " * 60_000, "en", "b", 1),
    (6, "\x00 \U0001F600 é \t\n", "en", "b", 1), (7, "short", "en", "b", 1),
]


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def model():
    return pii.train(pii.labelled_examples(64), epochs=1)


def labels(spark, rows=((1, 1, 0), (3, 0, 1), (4, None, None), (5, 1, 1))):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def questions(spark):
    return spark.createDataFrame([(1, PROSE), (2, None), (3, ""), (None, "never seen here at all")], "item_id long, text string")


REPORTS = {
    "repeats": lambda spark, docs, model: repeats.without_repeats(docs),
    "licences": lambda spark, docs, model: license_scan.license_report(docs),
    "quality rules": lambda spark, docs, model: quality_rules.quality_report(docs),
    "encoding": lambda spark, docs, model: bpe.encoding_report(docs, vocabulary()),
    "personal data": lambda spark, docs, model: pii.personal_data_report(docs, model),
    "quality scores": lambda spark, docs, model: quality_model.score_quality(docs, labels(spark)),
    "near-duplicates": lambda spark, docs, model: simhash.near_duplicate_groups(docs),
    "shards": lambda spark, docs, model: sharding.interleaved_shards(docs),
    "toxicity": lambda spark, docs, model: toxicity.score_toxicity(docs, labels(spark)),
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_return_every_row(spark, model, name):
    docs = spark.createDataFrame([(*row, 0.5, 1, True, "x") for row in ROWS], DOCS)
    found = REPORTS[name](spark, docs, model).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in ROWS)
    assert REPORTS[name](spark, docs.limit(0), model).collect() == []


def test_stages_keep_columns(spark, model):
    docs = spark.createDataFrame([(*row, 0.5, 1, True, "x") for row in ROWS], DOCS)
    stages = {
        quality_rules.keep_good: set(),
        simhash.one_of_each_group: {"", "None", "3", "4", "5", "6", "7"},
        lambda d: decontaminate.without_leaks(d, questions(spark)): {"1", "2", "None", "4", "5", "6", "7"},
        lambda d: pii.without_personal_data(d, model): {str(r[0]) for r in ROWS},
    }
    for stage, stay in stages.items():
        out = stage(docs)
        assert out.dtypes == docs.dtypes
        assert stage(docs.limit(0)).count() == 0
        if stay and "" not in stay:
            assert {str(r["doc_id"]) for r in out.collect()} == stay


def test_one_of_each_group_keeps_one_row(spark):
    rows = [(1, "a b c d"), (2, "A b c d"), (None, "a b c d"), (None, "quite another text"), (7, None), (8, ""), (9, "z"), (9, "z")]
    left = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, (r["doc_id"] for r in left))) == ["1", "7", "9", "None"]


def test_leaks_without_rows(spark):
    docs = spark.createDataFrame([(*row, 0.5, 1, True, "x") for row in ROWS], DOCS)
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks(docs, questions(spark)).collect()}
    assert found == {(None, 1), (3, 1)}
    assert decontaminate.benchmark_leaks(docs, questions(spark).limit(0)).count() == 0


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    for score in (quality_model.score_quality, toxicity.score_toxicity):
        assert 0 <= score(docs, labels(spark).limit(0)).first()["score"] <= 1
