"""Session helpers: the shared work folder and format names."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark ships Avro as an external module; its class name resolves even where the
# short name "avro" is not registered.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

# At most so many rows go into one file where a later step reads the files again: a file is read by one
# task, so a few long files would leave most cores idle.
ROWS_PER_FILE = 250_000


def avro_format(spark: SparkSession) -> str:
    """The Avro source name: ``tollgate.avroFormat`` if set, else the class name."""
    return spark.conf.get("tollgate.avroFormat", AVRO_CLASS)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Zones, staging tables and checkpoints of the jobs live under it, so every
    executor sees them and they outlive a lost executor.  Only a local session
    without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    if not configured:
        configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tollgate-")
    sc.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tollgate/{name}/{uuid.uuid4().hex}"


class Scratch:
    """A new folder for a run's intermediate tables, which all executors share."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, new_workspace(spark, name)

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """``frame`` written and read back: not computed again, and with a size that the planner knows."""
        frame.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{name}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per context.

    Pandas functions run in Python workers, which import ``tollgate`` by name; this
    adds the package as a zip to the context, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tollgate_shipped", False):
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    handle, archive = tempfile.mkstemp(prefix="tollgate-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._tollgate_shipped = True


def computed_once(df):
    """Keep later filters above the computed columns of ``df``.

    A filter on a computed column is otherwise moved below it together with a copy of
    its whole expression, which is then evaluated again for every row.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
