"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on. Times are compared as instants, so the session
# zone is pinned; AQE re-plans joins and shuffles from runtime sizes and splits
# skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages can be large; keep Arrow batches for the page reader small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    # Stored pages are packed to about an eighth; small splits spread reading them.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# What rows with whole texts need, where nothing else is set: batches for Python
# and row groups in written files that are small next to a task's share of memory.
TEXT_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "parquet.block.size": str(16 << 20),
}


def build_session(master: str = "local[*]", app_name: str = "rentgrid", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own, which is then registered as the
    checkpoint folder so ``DataFrame.checkpoint`` works too.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; it holds job tables and checkpoints"
        )
    root = tempfile.mkdtemp(prefix="rentgrid-")
    spark.sparkContext.setCheckpointDir(root)
    return work_root(spark)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the working root; the first write there makes it."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    This cuts lineage: a lost executor rereads the files instead of computing
    the steps before them again, and later joins see the table's true size.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def prepare_for_texts(spark: SparkSession) -> None:
    """Make the package importable by Python workers, and handle whole texts in small pieces.

    Spark's own 10,000 rows a batch would hold up to gigabytes of long texts. Sizes that
    were set by the user stay.
    """
    ship_package(spark)
    for key, value in TEXT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    An installed package is already on every worker. A source checkout is
    zipped once per application and added with ``addPyFile``, so batch
    functions (page reader, distance solver) unpickle on executors.
    """
    import zipfile

    import rentgrid

    sc = spark.sparkContext
    if getattr(sc, "_rentgrid_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(rentgrid.__file__))
    if "site-packages" in pkg_dir or "dist-packages" in pkg_dir:
        sc._rentgrid_shipped = True
        return
    out_dir = tempfile.mkdtemp(prefix="rentgrid-code-")
    archive = os.path.join(out_dir, "rentgrid.zip")
    root = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._rentgrid_shipped = True
