"""Ordinal regression on graded texts that the test makes up, and held-out accuracy on documents."""

import os
import random

from pyspark.sql import functions as F

from panelscore.llm.jobs import document_toxicity, held_out
from panelscore.llm.toxicity import fit_severity, predict_severity


def test_orders_grades(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        grade = i % 3
        words = [f"w{rng.randrange(200)}" for _ in range(30)] + ["awful"] * (grade == 1) + ["awful", "vile"] * (grade == 2)
        rows.append((i, " ".join(words), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_severity(docs)
    assert model.thresholds[0] < model.thresholds[1]
    got = predict_severity(docs.withColumn("severity", F.lit("clash")), model).join(docs, "doc_id")
    means = {row.grade: row.m for row in got.groupBy("grade").agg(F.avg("severity").alias("m")).collect()}
    assert means[0] < 0.2 and 0.8 < means[1] < 1.2 and means[2] > 1.8


def test_copies_do_not_fill_the_sample(spark):
    rows = [(i, f"w{i % 200} " + ("awful" if i % 2 else "nice"), i % 2) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    toxic = predict_severity(docs, fit_severity(docs, sample_rows=100), least_toxicity=0.5).where("toxic")
    assert {row.doc_id for row in toxic.collect()} == set(range(1, 20_000, 2))


def test_odd_rows_and_single_grade(spark):
    schema = "doc_id long, text string, grade int"
    odd = spark.createDataFrame([(1, None, 0), (1, None, 0), (None, "", None), (3, "x " * 50_000, 0)], schema)
    got = predict_severity(odd, fit_severity(odd)).collect()
    assert len(got) == 4 and not any(row.toxic for row in got)
    assert predict_severity(odd.limit(0), fit_severity(odd.limit(0))).count() == 0


def test_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(held_out(F.col("doc_id"))).withColumnRenamed("toxic", "label")
    counts = {(row.label, row.toxic): row["count"] for row in document_toxicity(spark, folder).join(labels, "doc_id").groupBy("label", "toxic").count().collect()}
    assert counts[1, True] > 0.8 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) < 0.02 * counts[0, False]
