"""Store intermediate results in the shared folder configured by ``spark.checkpoint.dir``.

Data written there survives executor loss. Scratch folders are removed when the application exits;
Spark removes checkpoints if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.filesystem import Location, ManagedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCOPED_FOLDERS: ContextVar[list[ManagedFolder]] = ContextVar("scratch folders")


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder that is accessible to all executors."""
    folder = _create_folder(Location(spark, _get_checkpoint_root(spark)))
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder.location


@contextmanager
def freed_afterwards() -> Iterator[None]:
    """On leaving the block, remove the scratch folders this thread created inside it.

    Intended for long-running applications, which cannot rely on cleanup at shutdown.
    """
    token = _SCOPED_FOLDERS.set(created_folders := [])
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in created_folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, path: str | None) -> Location:
    """Return a job's output location: ``path`` if given, otherwise a new scratch folder."""
    return Location(spark, path) if path else create_scratch_folder(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, computing it once and truncating its lineage."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in a scratch folder and read it back.

    This costs more to write than :func:`checkpointed`, but enables column pruning, lets many tasks
    read one oversized partition, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = (create_scratch_folder(spark) / "rows").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _create_folder(parent: Location) -> ManagedFolder:
    folder = ManagedFolder(parent, "tallystar")
    folder.remove_on_exit()
    return folder


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _create_folder(
            Location(spark, f"file://{tempfile.gettempdir()}")
        ).location.path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root
