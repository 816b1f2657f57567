"""Shared storage helpers, built on the Hadoop FileSystem API so that any supported file system works."""

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's modification time and size, or None for a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (status.getModificationTime(), status.getLen()) if status.isFile() else None


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file in place."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def create_new(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file if it does not exist. Among concurrent callers, exactly one gets True."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system has a check-then-create race condition, so two callers could both succeed.
        fs.mkdirs(hadoop_path.getParent())
        return getattr(spark._jvm, "java.io.File")(
            fs.makeQualified(hadoop_path).toUri()
        ).createNewFile()
    try:
        fs.create(hadoop_path, False).close()
    except Py4JJavaError:
        if not fs.exists(hadoop_path):
            raise
        return False
    return True


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Move a fully written file or folder from `draft` to its final `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not create {path}")


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    draft = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write_file(spark, draft, text)
    rename(spark, draft, path)


def get_or_create_marker(spark: SparkSession, path: str, text: str) -> str:
    """Return the contents of the marker file at `path`, creating it with `text` if it does not exist."""
    if not exists(spark, path):
        write_note(spark, path, text)
    return read_text_file(spark, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which every executor can reach.

    Only a session that runs in a single process may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="shortfall-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a unique path under the shared folder."""
    return (
        str(output)
        if output
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, so that it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and return it with its row count, which is computed in the same pass."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


def checkpoint_bytes(checkpointed_df: DataFrame) -> int:
    """Return the size in bytes of the files backing a DataFrame returned by `checkpoint`."""
    folder = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    fs, hadoop_path = _resolve_hadoop_path(checkpointed_df.sparkSession, folder)
    return fs.getContentSummary(hadoop_path).getLength()
