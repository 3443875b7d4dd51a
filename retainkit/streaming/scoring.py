"""Scoring subscribers as they arrive, with a churn model fitted earlier.

A finished churn job is saved as a scorer: its forest, the coding of its features and the two
lifetime values at which the value tiers part.  A stream then scores every new subscriber with
these parts alone, so a score doesn't depend on which others arrive with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from retainkit.functions.value import CLV_TIERS, recommended_action, risk_tier
from retainkit.operators.features import FeatureSpec, assemble
from retainkit.operators.forest import Forest, load_forest, save_forest
from retainkit.operators.models import class1_probability
from retainkit.operators.value import with_clv
from retainkit.plans.churn import ChurnResult
from retainkit.plans.domains import DOMAINS, DomainSpec
from retainkit.sources.documents import read_json_document, write_json_document

SETTINGS = (
    "domain string, numeric array<string>, categorical array<string>, levels map<string,array<string>>, "
    "tier_ends array<double>, horizon_months int"
)


@dataclass(frozen=True)
class Scorer:
    spec: DomainSpec
    forest: Forest | RandomForestClassificationModel
    features: FeatureSpec
    tier_ends: list[float]  # greatest lifetime value of the Low and of the Mid tier
    horizon_months: int

    def score(self, rows: DataFrame) -> DataFrame:
        """Key, ChurnProb, CLV, CLVTier, RiskTier and RecommendedAction of each row.

        The label isn't read.  A level that the fit hasn't seen, or a missing one, codes as zeros.
        Works on tables and on streams.
        """
        coded = assemble(self.spec.features(rows), self.features)
        scored = with_clv(class1_probability(self.forest, coded, "ChurnProb"), self.spec.monthly_value(), horizon=self.horizon_months)
        low, mid = self.tier_ends
        tier = F.when(F.col("CLV") <= low, CLV_TIERS[0]).when(F.col("CLV") <= mid, CLV_TIERS[1]).when(F.col("CLV").isNotNull(), CLV_TIERS[2])
        tiers = scored.withColumns({"CLVTier": tier, "RiskTier": risk_tier("ChurnProb")})
        action = recommended_action("CLVTier", "RiskTier").alias("RecommendedAction")
        return tiers.select(self.spec.key, "ChurnProb", "CLV", "CLVTier", "RiskTier", action)


def save_scorer(result: ChurnResult, path: str) -> None:
    """Write the parts of a churn job that scoring needs, overwriting ``path``."""
    spark = result.scored.sparkSession
    greatest = {r[0]: r[1] for r in result.scored.groupBy("CLVTier").agg(F.max("CLV")).collect()}
    low = greatest.get(CLV_TIERS[0], float("-inf"))
    coding = result.feature_spec
    settings = (result.spec.name, list(coding.numeric), list(coding.categorical), coding.levels, [low, greatest.get(CLV_TIERS[1], low)], result.horizon_months)
    save_forest(spark, result.forest, f"{path}/forest")
    write_json_document(spark.createDataFrame([settings], SETTINGS), f"{path}/settings")


def load_scorer(spark: SparkSession, path: str) -> Scorer:
    row = read_json_document(spark, f"{path}/settings", StructType.fromDDL(SETTINGS)).first()
    if row is None:
        raise FileNotFoundError(f"no scorer in {path}")
    coding = FeatureSpec(tuple(row.numeric), tuple(row.categorical), row.levels)
    return Scorer(DOMAINS[row.domain], load_forest(spark, f"{path}/forest"), coding, row.tier_ends, row.horizon_months)


def start_scoring_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    scorer: Scorer,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the score of every subscriber that lands under ``source_dir`` to a parquet table.

    Each subscriber is scored once, however often and in whichever batch a copy arrives: the keys
    seen so far are the stream's state.  With many millions of them, give the session the RocksDB
    state store.  The sink commits whole batches, so a restart loses and repeats nothing.
    """
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    scored = scorer.score(arriving.dropDuplicates([scorer.spec.key]))
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start(output_dir)
