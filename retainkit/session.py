"""Session, checkpoint and scratch-folder helpers.

Every job that cuts lineage uses a *reliable* checkpoint in the folder that the
cluster names in ``spark.checkpoint.dir``.  A value already set on the session
always wins; only a local session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.retainkit.outputDir"


def build_session(
    master: str = "local[*]",
    app_name: str = "retainkit",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting it only if unset.

    The folder comes from ``spark.checkpoint.dir``.  When neither the context nor
    the configuration names one and the session runs in local mode, a fresh
    temporary folder is used; on a cluster that would be a machine-local path, so
    the call fails instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="retainkit-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the "
            "executors can all reach"
        )
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_checkpoint(df: DataFrame) -> DataFrame:
    """:func:`reliable_checkpoint` for a table of many rows, kept as Parquet.

    Compressed columns take a fraction of the disk that checkpointed rows do.  Rows keep their
    values, but not their partitions or order.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs started without an explicit target write results.

    ``spark.retainkit.outputDir`` if set, else a folder inside the checkpoint
    directory (a shared location by construction).
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/outputs"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below :func:`output_root` for one run."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()
_SHIPPING = threading.Lock()  # concurrent fits ship the same package


def ship_package(spark: SparkSession, package) -> None:
    """Make ``package`` importable on executors (once per application).

    Steps that run Python on executors (``mapInPandas``) pickle their functions
    by reference, so the workers must be able to import the package.  A zip of
    it is added with ``SparkContext.addPyFile``; Spark serves the file to every
    executor, so it works whether or not the package is installed there.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = (sc.applicationId, package.__name__)
    with _SHIPPING:
        if key in _SHIPPED:
            return
        root = os.path.dirname(os.path.abspath(package.__file__))
        parent = os.path.dirname(root)
        archive = os.path.join(tempfile.mkdtemp(prefix="retainkit-code-"), f"{package.__name__}.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
        _SHIPPED.add(key)
