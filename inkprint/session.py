"""Session settings and the shared work folder for saved models, tables and checkpoints."""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for: adaptive execution re-plans joins and coalesces
# shuffle partitions at run time, and skewed shuffle partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Input splits: files are cut into at most maxPartitionBytes (128 MB by default) or
    # their share of the cores, whichever is smaller; a low open cost lets small inputs
    # spread over all cores without changing how large inputs are split.
    "spark.sql.files.openCostInBytes": "1048576",
}

_local_root: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "inkprint",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session for local runs and tests; on a cluster, use the cluster's own session.

    A local session gets its own fresh checkpoint folder unless `extra` names one.
    """
    conf = {**RECOMMENDED_CONF, **(extra or {})}
    conf.setdefault(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="inkprint-"))
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir in the session.

    Only a session with a local master may name none: a fresh local folder is then taken,
    once per process, so later calls agree. On a cluster this raises ValueError, since each
    executor would write to its own disk.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            root = None
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        if "root" not in _local_root:
            _local_root["root"] = tempfile.mkdtemp(prefix="inkprint-")
        root = _local_root["root"]
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


# Version of the layout of saved models, tables and stream checkpoints; a new layout gets
# fresh folders instead of resuming from state written by an older one.
LAYOUT_VERSION = "v1"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared checkpoint folder, e.g. work_dir(spark, "models", "frequency").

    Parts with other characters than plain letters, digits and `_.=-` get a hash of the whole
    part, so that different parts never share a folder.
    """
    clean = []
    for part in parts:
        plain = re.sub(r"[^A-Za-z0-9_.=-]+", "_", part).strip("_")
        clean.append(plain if plain == part else
                     f"{plain[-60:]}-{hashlib.sha256(part.encode()).hexdigest()[:16]}".lstrip("-"))
    return "/".join([checkpoint_root(spark), "inkprint", LAYOUT_VERSION, *clean])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system (local, HDFS, object store...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
