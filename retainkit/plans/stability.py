"""How stable the customer segments of each domain are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.operators.stability import pair_agreement, settled_starts
from retainkit.plans.churn import ChurnParams
from retainkit.plans.domains import DOMAINS, clean_media
from retainkit.plans.jobs import SOURCE_TABLES
from retainkit.session import fresh_path, table_checkpoint
from retainkit.sources.tables import read_table


def stability_of(customers: DataFrame, domain: str, labels_path: str, params: ChurnParams = ChurnParams()) -> DataFrame:
    """Agreement of every two seeded starts; each customer's labels are written to ``labels_path``."""
    spec = DOMAINS[domain]
    starts = settled_starts(customers, spec.key, list(spec.cluster_features), params.clusters, params.restarts, params.seed)
    starts.labels.write.mode("overwrite").parquet(labels_path)
    labels = customers.sparkSession.read.parquet(labels_path)
    within = F.array(*(F.lit(x) for x in starts.within))
    return pair_agreement(labels, len(starts.within)).select(
        F.lit(domain).alias("domain"), "start_a", "start_b", "ari", within[F.col("start_a")].alias("within_a"), within[F.col("start_b")].alias("within_b")
    )


def segment_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement between the k-means starts of the telecom, media and shop segments."""
    parts = []
    for domain, spec in DOMAINS.items():
        raw = read_table(spark, folder, SOURCE_TABLES[domain])
        # segments don't need a label of two classes
        customers = clean_media(raw, binary=False) if domain == "media" else spec.prepare(raw)
        parts.append(stability_of(table_checkpoint(customers), domain, fresh_path(spark, f"{domain}_segment_starts")))
    return reduce(DataFrame.unionByName, parts)
