"""Saved churn models: scoring a stream, and jobs on exports with other headers."""

import tempfile

import pytest
from pyspark.sql import functions as F

from retainkit.operators.models import ForestParams
from retainkit.plans.churn import ChurnParams, run_churn
from retainkit.plans.domains import MEDIA, TELCO
from retainkit.plans.exports import publish_export_job
from retainkit.sources.csv import write_headed_csv
from retainkit.sources.tables import read_table
from retainkit.streaming.scoring import load_scorer, save_scorer, start_scoring_stream

LIGHT = ChurnParams(restarts=1, forest=ForestParams(num_trees=10, max_depth=4))
SCORES = ["ChurnProb", "CLV", "CLVTier", "RiskTier", "RecommendedAction"]


def test_stream_scores_each_subscriber_as_the_job_does(spark, data_root):
    root = tempfile.mkdtemp(prefix="scoring-")
    raw = read_table(spark, f"{data_root}/sf0.001", "telco_subscribers")
    result = run_churn(raw, TELCO, LIGHT)
    save_scorer(result, f"{root}/scorer")
    # every subscriber arrives twice, the copies in other batches and in another order
    for part in (raw.filter("tenure > 20"), raw.filter("tenure <= 40"), raw.filter("tenure <= 20 OR tenure > 40")):
        part.drop("Churn").repartition(3).write.mode("append").parquet(f"{root}/landing")
        scorer = load_scorer(spark, f"{root}/scorer")
        start_scoring_stream(spark, f"{root}/landing", raw.drop("Churn").schema, scorer, f"{root}/out", f"{root}/progress", 2).awaitTermination()
    got = {r.customerID: tuple(r)[1:] for r in spark.read.parquet(f"{root}/out").collect()}
    assert spark.read.parquet(f"{root}/out").count() == len(got)
    assert got == {r.customerID: tuple(r)[1:] for r in result.scored.select("customerID", *SCORES).collect()}
    unseen = scorer.score(raw.limit(1).withColumns({"Contract": F.lit("Ten year"), "gender": F.lit(None).cast("string")})).first()
    assert 0 <= unseen.ChurnProb <= 1
    with pytest.raises(FileNotFoundError):
        load_scorer(spark, f"{root}/nothing")


def test_export_with_other_headers_and_fewer_columns(spark, data_root):
    root = tempfile.mkdtemp(prefix="export-")
    headers = {"churned": "left", "monthly_fee": "price", "subscription_type": "plan"}
    export = read_table(spark, f"{data_root}/sf0.001", "media_subscribers").drop("age", "favorite_genre").withColumnsRenamed(headers)
    export = export.select(*reversed(export.columns), F.lit("kept").alias("note"))
    write_headed_csv(export, f"{root}/export")
    result, out = publish_export_job(f"{root}/export", MEDIA, headers, f"{root}/out", LIGHT)
    scored = spark.read.option("header", "true").csv(f"{out}/scored")
    assert scored.columns == [*export.columns, "Segment", *SCORES]
    assert scored.count() == export.select("customer_id").distinct().count() and scored.filter("note != 'kept'").isEmpty()
    assert not {"age", "favorite_genre"} & set(result.feature_spec.names)
    plans = spark.read.json(f"{out}/summary").first().churn_by_plan.asDict()
    rate = export.filter("plan = 'Basic'").dropDuplicates(["customer_id"]).select(F.avg(F.lower(F.trim("left")).isin("1", "yes").cast("int"))).first()[0]
    assert plans["Basic"] == pytest.approx(rate, abs=1e-4)
    # a loaded table gives the same scores as its file
    again = publish_export_job(export, MEDIA, headers, f"{root}/again", LIGHT)[0]
    assert again.scored.select("customer_id", "ChurnProb").exceptAll(result.scored.select("customer_id", "ChurnProb")).isEmpty()


@pytest.mark.parametrize(("drop", "headers", "message"), [("left", {"churned": "left"}, "churned .headed left."), ("watch_hours", {}, "watch_hours"), ("", {"churned": "region"}, "more than one")])
def test_exports_that_lack_or_repeat_a_column_fail_by_name(spark, data_root, drop, headers, message):
    export = read_table(spark, f"{data_root}/sf0.001", "media_subscribers").drop(drop)
    with pytest.raises(ValueError, match=message):
        publish_export_job(export.drop("churned") if drop == "left" else export, MEDIA, headers, "/nowhere", LIGHT)
