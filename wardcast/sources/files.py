"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

import hashlib
import uuid
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of two per entry.
    jvm = spark.sparkContext._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.unfinished")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file. Raise ``FileExistsError`` if it already exists."""
    write_bytes(spark, path, text.encode())


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    return read_bytes(spark, path).decode()


def remove_checkpoint(rows: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``checkpoint``. The DataFrame can't be read afterwards."""
    checkpoint_file = rows._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if checkpoint_file.isDefined():
        fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, checkpoint_file.get())
        fs.delete(hadoop_path, True)


def digest(*values: object) -> str:
    """Return a short, filename-safe hash of ``values``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def file_metadata_hash() -> Column:
    """Hash the path, size and modification time of each row's source file. Filtering on it prunes whole files."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def _list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def collect_file_metadata_hashes(spark: SparkSession, paths: list[str]) -> list[int]:
    """Return the ``file_metadata_hash`` of each file under ``paths``."""
    return [
        row[0]
        for row in _list_files(spark, paths).select(file_metadata_hash()).collect()
    ]


def compute_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a ``digest`` of the paths, sizes and modification times of the files under ``paths``."""
    return digest(
        _list_files(spark, paths).select(F.bit_xor(file_metadata_hash())).first()[0]
    )
