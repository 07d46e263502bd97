"""Session settings and shared working folders.

Every job calls :func:`prepare` on the session it is given: the time functions of
this library assume a UTC session.  Intermediate tables are written below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``); a folder is only
created when that setting is missing, which is the case for local sessions such as
tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which the time functions of this library assume.

    Performance settings (adaptive execution, skew splitting, partition sizes) are left
    to the session; adaptive execution is on by default.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starloom") -> SparkSession:
    """A session for local runs; clusters pass their own session to the jobs instead."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local session gets a new local folder; a cluster session must
    name a shared folder, since a folder on one machine is not visible to the others.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no SparkContext on the client
        sc = None
    current = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="starloom-checkpoint-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder below the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/starloom-work/{purpose}-{uuid.uuid4().hex[:12]}"


def work_database(spark: SparkSession, purpose: str) -> str:
    """The name of a new database, unique to this call, whose tables lie below the shared checkpoint folder."""
    name = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work_folder(spark, purpose)}'")
    return name
