"""The churn job on a subscriber export as another system writes it.

An export may head its columns in its own way, order them freely and lack some model features.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retainkit.plans.churn import ChurnParams, ChurnResult, run_churn
from retainkit.plans.domains import SCORE_COLUMNS, DomainSpec
from retainkit.plans.jobs import write_churn_result
from retainkit.plans.summaries import churn_summary
from retainkit.session import fresh_path
from retainkit.sources.csv import read_headed_csv


def read_export(spark: SparkSession, path: str, spec: DomainSpec, headers: dict[str, str]) -> DataFrame:
    """The CSV's columns under its own headers; those the domain knows as numbers are typed."""
    known = {header: column for column, header in headers.items()}
    names = spark.read.option("header", "true").csv(path).columns
    types = [spec.column_types.get(known.get(name, name), "string") for name in names]
    return read_headed_csv(spark, path, StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in zip(names, types))))


def under_known_names(export: DataFrame, spec: DomainSpec, headers: dict[str, str]) -> DataFrame:
    """``export`` with the domain's names for its columns.

    Fails by name if the key, the label or a column that segments rest on is absent, or if two
    columns would share a name.
    """
    known = {header: column for column, header in headers.items()}
    names = [known.get(c, c) for c in export.columns]
    if clashing := sorted({c for c in names if names.count(c) > 1}):
        raise ValueError(f"the {spec.name} export has more than one column for: {', '.join(clashing)}")
    needed = [c for c in (spec.key, spec.label, *spec.cluster_features) if c not in spec.derived]
    if absent := [f"{c} (headed {headers[c]})" if c in headers else c for c in needed if c not in names]:
        raise ValueError(f"the {spec.name} export lacks: {', '.join(absent)}")
    return export.toDF(*names)


def publish_export_job(
    export: DataFrame | str,
    spec: DomainSpec,
    headers: dict[str, str] | None = None,
    output_dir: str | None = None,
    params: ChurnParams = ChurnParams(),
) -> tuple[ChurnResult, str]:
    """Score an export, given as a CSV path or a table; write scored rows, summary and model report.

    ``headers`` maps the domain's column names to the export's where they differ.  Absent model
    features are left out.  The scored table keeps all columns of the export under their own
    headers.  The output folder is overwritten.
    """
    spark, headers = SparkSession.active(), headers or {}
    table = read_export(spark, export, spec, headers) if isinstance(export, str) else export
    rows = under_known_names(table, spec, headers)
    result = run_churn(rows, replace(spec, output_columns=(*rows.columns, *spec.derived, *SCORE_COLUMNS)), params)
    out = output_dir or fresh_path(spark, f"{spec.name}_export")
    scored = result.output().toDF(*table.columns, *spec.derived, *SCORE_COLUMNS)
    write_churn_result(result, scored, churn_summary(result), out)
    return result, out
