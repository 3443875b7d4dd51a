"""Model inputs: z-scores, dummy coding with stable names, vector assembly.

Feature *names* (which may contain spaces, e.g. ``Contract_Two year``) are kept
apart from the physical column names used inside plans (``_f0``, ``_f1`` ...).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A categorical column with more levels than this is almost surely an id.  A model holds
# statistics for every level on the driver, so no model could take it anyway.
MAX_LEVELS = 1_000_000
# Columns with more levels get their codes from a table instead of one expression per level.
MOST_LEVEL_EXPRESSIONS = 100


def standardize(df: DataFrame, columns: list[str], prefix: str = "z_") -> tuple[DataFrame, dict]:
    """Add ``prefix + c`` = (c - mean) / population deviation for each column.

    A column whose deviation is 0 (or undefined) gives 0.  The statistics come
    from one aggregate; only 2 numbers per column reach the driver.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    stats = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}
    out = df
    for c in columns:
        mean, sd = stats[c]
        if mean is None or sd is None or sd == 0.0:
            z = F.lit(0.0)
        else:
            z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
        out = out.withColumn(prefix + c, z)
    return out, stats


def learn_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct non-null values per column, in code-point order (one aggregate)."""
    if not columns:
        return {}
    # size first, with a sketch: an id-like column must not be collected whole
    sizes = df.agg(*[F.approx_count_distinct(F.col(c), 0.05).alias(c) for c in columns]).first()
    too_many = {c: sizes[c] for c in columns if sizes[c] > MAX_LEVELS * 1.2}
    if too_many:
        raise ValueError(f"too many levels to dummy-code: {too_many}")
    narrow = [c for c in columns if sizes[c] <= MOST_LEVEL_EXPRESSIONS]
    row = df.agg(F.count("*"), *[F.collect_set(F.col(c).cast("string")).alias(c) for c in narrow]).first()
    levels = {}
    for c in columns:
        if c in narrow:
            values = sorted(row[c] or [])
        else:  # a set of all levels would have to pass through one task
            values = sorted(r[0] for r in df.select(F.col(c).cast("string")).distinct().collect() if r[0] is not None)
        if len(values) > MAX_LEVELS:
            raise ValueError(f"column {c} has {len(values)} levels; too many to dummy-code")
        levels[c] = values
    return levels


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered model features: numeric columns first, then dummy indicators.

    ``levels`` holds every level learned per categorical column; the first one
    of each is the dropped reference level.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    levels: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        out = list(self.numeric)
        for c in self.categorical:
            out += [f"{c}_{lv}" for lv in self.levels.get(c, [])[1:]]
        return out

    def expressions(self) -> list[Column]:
        """One double expression per feature, in :attr:`names` order.

        Numeric nulls become 0.0 (trees can split them off); a null or unseen
        level codes as all zeros.
        """
        return self.numeric_expressions() + [e for c in self.categorical for e in self.level_expressions(c)]

    def numeric_expressions(self) -> list[Column]:
        return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.numeric]

    def level_expressions(self, c: str) -> list[Column]:
        return [F.col(c).cast("string").eqNullSafe(level).cast("double") for level in self.levels.get(c, [])[1:]]

    def to_json(self) -> dict:
        return {"numeric": list(self.numeric), "categorical": list(self.categorical), "levels": self.levels}

    @staticmethod
    def from_json(doc: dict) -> "FeatureSpec":
        return FeatureSpec(tuple(doc["numeric"]), tuple(doc["categorical"]), dict(doc["levels"]))


def fit_feature_spec(df: DataFrame, numeric: list[str], categorical: list[str]) -> FeatureSpec:
    """Learn the dummy levels of ``categorical`` over all rows of ``df``."""
    present_num = [c for c in numeric if c in df.columns]
    present_cat = [c for c in categorical if c in df.columns]
    return FeatureSpec(tuple(present_num), tuple(present_cat), learn_levels(df, present_cat))


def assemble(df: DataFrame, spec: FeatureSpec, out: str = "features") -> DataFrame:
    """Add the feature vector column ``out`` (dense or sparse, MLlib's choice)."""
    wide = {c: f"_code{i}" for i, c in enumerate(spec.categorical) if len(spec.levels.get(c, [])) > MOST_LEVEL_EXPRESSIONS}
    coded = df
    for c, code in wide.items():
        coded = _with_code_vector(coded, c, spec.levels[c], code)
    parts = spec.numeric_expressions()
    for c in spec.categorical:
        parts += [F.col(wide[c])] if c in wide else spec.level_expressions(c)
    tmp = [f"_f{i}" for i in range(len(parts))]
    staged = coded.select("*", *[e.alias(t) for e, t in zip(parts, tmp)])
    vec = VectorAssembler(inputCols=tmp, outputCol=out, handleInvalid="error").transform(staged)
    return vec.drop(*tmp, *wide.values())


def _with_code_vector(df: DataFrame, column: str, levels: list[str], out: str) -> DataFrame:
    """Add ``out``, a sparse vector of the indicators of all levels but the first.

    The level table has at most MAX_LEVELS short rows, so it is broadcast.
    """
    spark, last = df.sparkSession, float(len(levels) - 1)  # ``last`` codes the first level, a missing or an unseen one
    table = spark.createDataFrame([(level, float(n)) for n, level in enumerate(levels[1:])], "_level string, _number double")
    coded = df.join(F.broadcast(table), F.col(column).cast("string") == F.col("_level"), "left").fillna(last, ["_number"])
    encoder = OneHotEncoder(inputCols=["_number"], outputCols=[out], dropLast=True)
    return encoder.fit(spark.createDataFrame([(last,)], "_number double")).transform(coded).drop("_level", "_number")


def long_feature_matrix(df: DataFrame, key: str, spec: FeatureSpec) -> DataFrame:
    """One row per (key, feature): ``position`` (1-based), ``feature``, ``value``."""
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("feature"), expr.alias("value"))
        for i, (name, expr) in enumerate(zip(spec.names, spec.expressions()))
    ]
    return df.select(key, F.inline(F.array(*entries))).select(
        key, F.col("position").cast("int"), "feature", F.col("value").cast("double")
    )
