"""Which e-mail should each customer get: one conversion model for each arm of the test."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.operators.features import assemble, fit_feature_spec
from retainkit.operators.models import class1_probability, fit_forest, spread_for_scoring
from retainkit.operators.split import stratified_holdout
from retainkit.plans.uplift import CATEGORICAL, NUMERIC, UpliftParams
from retainkit.session import fresh_path, table_checkpoint
from retainkit.sources.documents import write_json_document
from retainkit.sources.tables import read_table

#: Probability column of each arm; of equal ones the first listed arm is best.
ARMS = {"p_none": "No E-Mail", "p_mens": "Mens E-Mail", "p_womens": "Womens E-Mail"}


def arm_probabilities(train: DataFrame, holdout: DataFrame, params: UpliftParams) -> DataFrame:
    """``holdout`` with the probability that each arm's e-mail leads to a purchase.

    Classes aren't reweighted, so that the arms' probabilities compare.  An arm whose training rows
    share one outcome gives that outcome, one without rows gives null.
    """

    def fit(arm: str):
        rows = train.filter(F.col("segment") == arm).withColumn("weight", F.lit(1.0))
        outcomes = [r[0] for r in rows.select("conversion").distinct().collect()]
        return fit_forest(rows, "conversion", params.forest) if len(outcomes) > 1 else (outcomes or [None])[0]

    with ThreadPoolExecutor(max_workers=len(ARMS)) as pool:
        models = dict(zip(ARMS, pool.map(fit, ARMS.values())))
    for column, model in models.items():
        if model is None or isinstance(model, int):
            holdout = holdout.withColumn(column, F.lit(model).cast("double"))
        else:
            holdout = class1_probability(model, holdout, column)
    return holdout


def choose_arms(campaign: DataFrame, params: UpliftParams = UpliftParams()) -> tuple[DataFrame, DataFrame]:
    """Holdout rows with each arm's probability and the best arm, and how well the choice does.

    Rows of other or missing arms are left out.  The second table has the conversion rate of each
    arm's holdout rows, and that of all rows that happened to get their best arm.
    """
    known = campaign.filter(F.col("segment").isin(*ARMS.values()))
    coding = fit_feature_spec(known, list(NUMERIC), list(CATEGORICAL))
    split, _ = stratified_holdout(known, "row_id", "segment", params.test_fraction, params.seed)
    rows = table_checkpoint(spread_for_scoring(assemble(split, coding).select("row_id", "segment", "conversion", "features", "is_test")))
    scored = arm_probabilities(rows.filter(~F.col("is_test")), rows.filter("is_test"), params)
    best = F.coalesce(*(F.when(F.col(p) == F.greatest(*ARMS), arm) for p, arm in ARMS.items()))
    chosen = table_checkpoint(scored.withColumn("best_arm", best).drop("features", "is_test"))
    rate = (F.count("*").alias("customers"), F.avg("conversion").alias("conversion_rate"))
    report = chosen.groupBy(F.col("segment").alias("received")).agg(*rate)
    return chosen, report.unionByName(chosen.filter("segment = best_arm").agg(*rate).withColumn("received", F.lit("best arm")))


def email_arm_choice(spark: SparkSession, folder: str) -> DataFrame:
    """The best e-mail for every holdout customer; conversion rates are written beside it as JSON."""
    chosen, report = choose_arms(read_table(spark, folder, "email_campaign"))
    write_json_document(report, fresh_path(spark, "email_arm_choice"))
    return chosen.select("row_id", "segment", "conversion", "p_mens", "p_womens", "p_none", "best_arm")
