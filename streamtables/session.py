"""Session settings and output locations shared by all jobs."""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()

# Settings every job relies on: UTC for all time arithmetic and formatting,
# adaptive execution for runtime re-planning of shuffles, joins and skew.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keep one JSON parse per record: the JSON expression rewrite would prune the
    # schema per extracted field and parse the same value once per field.
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Case mapping follows the JVM locale, so pin a neutral one on every JVM.
JVM_LOCALE = "-Duser.language=en -Duser.country=US"


def build_session(master: str | None = None, app_name: str = "streamtables",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.driver.extraJavaOptions", JVM_LOCALE)
               .config("spark.executor.extraJavaOptions", JVM_LOCALE)
               .config("spark.ui.enabled", "false"))
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on to an existing session,
    and make this package importable by the session's Python workers."""
    for k, v in SESSION_SETTINGS.items():
        if k.startswith("spark.sql.streaming.stateStore"):
            continue  # fixed per checkpoint; set at session build time only
        spark.conf.set(k, v)
    ship_package(spark)
    return spark


def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(root):
            dirnames[:] = sorted(d for d in dirnames if d != "__pycache__")
            for name in sorted(filenames):
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    data = buf.getvalue()
    return data, hashlib.sha256(data).hexdigest()[:16]


def ship_package(spark: SparkSession) -> None:
    """Add this package to the context's Python files once (like ``--py-files``).

    User functions and per-partition side effects are pickled by reference, so
    executors must be able to import the package.  The archive is staged in the
    shared folder, from which Spark distributes it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    data, digest = _package_zip()
    target = f"{shared_dir(spark)}/streamtables/_pyfiles/streamtables-{digest}.zip"
    local = target.removeprefix("file:")
    if "://" in local:
        from pyarrow import fs as pafs
        filesystem, path = pafs.FileSystem.from_uri(local)
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(path) as out:
            out.write(data)
    else:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        if not os.path.exists(local):
            with open(local, "wb") as out:
                out.write(data)
    sc.addPyFile(target)
    _SHIPPED.add(app)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and saved reader positions live below it,
    so they survive the loss of any executor.  The folder is never invented
    here: a session without the setting is a configuration error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/streamtables/{name}-{uuid.uuid4().hex[:12]}"
