"""Holdout metrics: exact and binned ROC AUC, classification report."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainkit.operators.ranking import global_rank


def roc_auc_exact(df: DataFrame, score: str, labels: list[str], key: str) -> DataFrame:
    """Rows (label, positives, negatives, auc): tie-aware Mann-Whitney AUC.

    One ascending rank by (score, key); a tie group of scores then spans a
    contiguous rank interval, whose midpoint is the group's mid-rank.  AUC =
    (sum of positive mid-ranks - P(P+1)/2) / (P N); null when a class is empty.
    """
    ranked = global_rank(df.select(key, score, *labels).filter(F.col(score).isNotNull()), [score, key], rank_col="_r")
    groups = ranked.frame.groupBy(score).agg(
        F.min("_r").alias("_lo"),
        F.max("_r").alias("_hi"),
        *[F.sum(F.col(lb).cast("bigint")).alias(f"_p_{lb}") for lb in labels],
        F.count(F.lit(1)).alias("_n"),
    )
    aggs = [F.sum("_n").alias("_n")]
    for lb in labels:
        aggs += [
            F.sum(F.col(f"_p_{lb}")).alias(f"P_{lb}"),
            F.sum(F.col(f"_p_{lb}").cast("double") * (F.col("_lo") + F.col("_hi")) / 2.0).alias(f"R_{lb}"),
        ]
    totals = groups.agg(*aggs)
    parts = []
    for lb in labels:
        p = F.coalesce(F.col(f"P_{lb}"), F.lit(0)).cast("bigint")
        n = (F.coalesce(F.col("_n"), F.lit(0)) - p).cast("bigint")
        auc = F.when((p > 0) & (n > 0), (F.col(f"R_{lb}") - p.cast("double") * (p + 1) / 2.0) / (p.cast("double") * n))
        parts.append(totals.select(F.lit(lb).alias("label"), p.alias("positives"), n.alias("negatives"), auc.alias("auc")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def roc_auc_binned(df: DataFrame, score: str, labels: list[str], bins: int = 1000) -> DataFrame:
    """Rows (label, auc) from at most ``bins`` score bins that hold about as many rows each.

    The bins' borders are approximate quantiles, so bunched scores are told apart as well as
    spread ones.  Only per-bin counts are shuffled (a map-side combined aggregate); the
    trapezoid sum runs over at most ``bins`` rows.  Within a bin positives and negatives count
    as tied, so the error is bounded by the bin mass.
    """
    spark = df.sparkSession
    scored = df.filter(F.col(score).isNotNull()).withColumn("_s", F.col(score).cast("double"))
    edges = scored.agg(F.percentile_approx("_s", [i / bins for i in range(1, bins)], 10 * bins)).first()[0]
    if not edges:
        return spark.createDataFrame([(lb, None) for lb in labels], "label string, auc double")
    binned = Bucketizer(splits=[float("-inf"), *sorted(set(edges)), float("inf")], inputCol="_s", outputCol="_b").transform(scored)
    counts = (
        binned.groupBy("_b")
        .agg(*[F.sum(F.col(lb).cast("bigint")).alias(f"p_{lb}") for lb in labels], F.count(F.lit(1)).alias("n"))
        .collect()
    )
    counts.sort(key=lambda r: r["_b"])
    rows = []
    for lb in labels:
        pos = [int(r[f"p_{lb}"] or 0) for r in counts]
        neg = [int(r["n"]) - p for r, p in zip(counts, pos)]
        P, N = sum(pos), sum(neg)
        if P == 0 or N == 0:
            rows.append((lb, None))
            continue
        below, acc = 0, 0.0
        for p, n in zip(pos, neg):
            acc += p * (below + 0.5 * n)
            below += n
        rows.append((lb, acc / (P * N)))
    return spark.createDataFrame(rows, "label string, auc double")


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows (class, precision, recall, f1, support) for '0', '1', accuracy, macro and weighted avg.

    A zero denominator gives 0.  Everything after the single confusion-count
    aggregate is column arithmetic on one row.
    """
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    conf = df.agg(
        F.sum(((y == 1) & (p == 1)).cast("bigint")).alias("tp"),
        F.sum(((y == 0) & (p == 1)).cast("bigint")).alias("fp"),
        F.sum(((y == 1) & (p == 0)).cast("bigint")).alias("fn"),
        F.sum(((y == 0) & (p == 0)).cast("bigint")).alias("tn"),
    ).na.fill(0)

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)

    def f1(pr, rc):
        return F.when((pr + rc) == 0, F.lit(0.0)).otherwise(2 * pr * rc / (pr + rc))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    m = conf.select(
        ratio(tn, tn + fn).alias("p0"), ratio(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        ratio(tp, tp + fp).alias("p1"), ratio(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        ratio(tp + tn, tp + tn + fp + fn).alias("acc"), (tp + tn + fp + fn).alias("n"),
    ).select("*", f1(F.col("p0"), F.col("r0")).alias("f0"), f1(F.col("p1"), F.col("r1")).alias("f1"))
    w0 = F.col("s0") / F.when(F.col("n") == 0, F.lit(1)).otherwise(F.col("n"))
    w1 = F.col("s1") / F.when(F.col("n") == 0, F.lit(1)).otherwise(F.col("n"))
    def row(name, precision, recall, f1_value, support):
        return F.struct(
            F.lit(name).alias("class"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1_value.alias("f1"),
            support.alias("support"),
        )

    c = F.col
    rows = F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1"), c("s1")),
        row("accuracy", c("acc"), c("acc"), c("acc"), c("n")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, c("n")),
        row("weighted avg", c("p0") * w0 + c("p1") * w1, c("r0") * w0 + c("r1") * w1, c("f0") * w0 + c("f1") * w1, c("n")),
    )
    return m.select(F.inline(rows)).select(
        "class",
        F.col("precision").cast("double"),
        F.col("recall").cast("double"),
        F.col("f1").cast("double"),
        F.col("support").cast("bigint"),
    )
