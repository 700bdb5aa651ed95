import numpy as np
import pytest
from pyspark.sql import functions as F

from venuelens.llm.jobs import fit_quality
from venuelens.llm.quality import fit_grades, fit_ordinal, with_grades


def test_thresholds_are_ordered_and_follow_the_grades():
    rng = np.random.default_rng(0)
    x = rng.normal(size=3000)
    grades = np.digitize(2 * x + rng.logistic(size=3000), [-1.0, 0.5, 3.0])
    model = fit_ordinal([(np.array([3]), np.array([v])) for v in x], grades, steps=600, decay=0)
    assert np.allclose(model.thresholds, [-1.0, 0.5, 3.0], atol=0.25)
    assert abs(model.weights[3] - 2) < 0.25


def test_held_out_documents(spark, data_root):
    """Fitted on documents with even ids, judged on those with odd ids."""
    folder = data_root / "sf0.1"
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    labels = spark.read.parquet(str(folder / "labels.parquet")).withColumn(
        "grade", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2))
    model = fit_grades(docs, labels.where("doc_id % 2 = 0"))
    got = with_grades(docs, model, 2).join(
        labels.where("doc_id % 2 = 1"), "doc_id").select("grade", "tail_probability").toPandas()
    kept = got["tail_probability"] >= 0.5
    for grade, least in ((0, 0.9), (1, 0.95), (2, 0.99)):
        right = (kept == (grade == 2))[got["grade"] == grade].mean()
        assert right >= least, (grade, right)


def test_odd_rows(spark, make_docs, odd_rows, data_root):
    model = fit_quality(spark, str(data_root / "sf0.01"))
    got = with_grades(make_docs(odd_rows), model, 2).collect()
    assert len(got) == len(odd_rows) and all(0 <= r.tail_probability <= 1 for r in got)
    score = {r.doc_id: r.expected_grade for r in got}
    assert score[1] == score[2] == score[3] and score[6] == score[7]
    assert with_grades(make_docs([]), model, 2).collect() == []
    nothing = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, grade int")
    with pytest.raises(ValueError):
        fit_grades(make_docs(odd_rows), nothing)
