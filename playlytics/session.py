"""Session set-up and shared working folders.

Jobs that store intermediate or output tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh local folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "playlytics", master: str | None = None, shuffle_partitions: int | None = None):
    """A session with adaptive execution on and UTC as the session time zone.

    The jobs do not depend on the session time zone; UTC only makes shown
    timestamps read as the feeds state them.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``, else from the context's checkpoint
    folder. Only a local session with neither gets a fresh local folder.
    """
    sc = _context(spark)
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir() if sc is not None else None
    if existing:
        return existing.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="playlytics-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
