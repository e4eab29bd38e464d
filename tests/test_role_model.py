"""The learned IT classifier: held-out accuracy, and odd rows made up here."""

import os

import pytest
from pyspark.ml import PipelineModel

from jobtide.operators import role_model
from jobtide.plans import taxonomy
from jobtide.sources.workspace import work_root

SCHEMA = "obs_id long, title string, skills string, position string, employment_type string, category_primary string"


def test_held_out_adverts_are_labelled_right(spark, sf01):
    rows = taxonomy.role_classifier(spark, sf01)
    raw = spark.read.parquet(os.path.join(sf01, "postings_raw.parquet"))
    examples = role_model.role_examples(raw)
    assert rows.count() == rows.select("obs_id").distinct().count() == examples.where("label is null or test").count()
    assert rows.where("(predicted = 'IT') <> (p_it >= 0.5) or p_it not between 0 and 1").isEmpty()
    runs = os.path.join(work_root(spark), "role-classifier")
    newest = max((os.path.join(runs, run) for run in os.listdir(runs)), key=os.path.getmtime)
    report = spark.read.parquet(f"{newest}/accuracy").first()
    assert report.tested > 100 and report.accuracy >= 0.85
    again = role_model.predicted_roles(examples.where("label is null or test"), PipelineModel.load(f"{newest}/model"))
    assert again.select("obs_id", "predicted", "p_it").exceptAll(rows).isEmpty()


def test_missing_texts_and_repeated_rows(spark):
    rows = [(i, "python developer" if i % 2 else "bank cashier", None, None, None, " IT " if i % 2 else "Non-IT") for i in range(1, 40)]
    rows += [(101, "senior python developer", None, None, None, None), (102, None, None, None, None, "other"),
             (103, "cashier", "non", "", None, ""), (103, "cashier", "non", "", None, ""), (None, "x", None, None, None, "IT")]
    examples = role_model.role_examples(spark.createDataFrame(rows, SCHEMA))
    got = {r.obs_id: r for r in role_model.predicted_roles(examples, role_model.fit_role_model(examples)).collect()}
    assert len(got) == 42 and {i: got[i].label for i in (101, 102, 103)} == dict.fromkeys((101, 102, 103))
    assert (got[101].predicted, got[103].predicted) == ("IT", "Non-IT") and 0 <= got[102].p_it <= 1
    assert all(got[i].predicted == ("IT" if i % 2 else "Non-IT") for i in range(1, 40))
    with pytest.raises(ValueError, match="no labelled adverts"):
        role_model.fit_role_model(examples.limit(0))
