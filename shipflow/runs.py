"""Fresh output folders for one run, and tables kept there between steps, under the session's shared checkpoint folder."""

from __future__ import annotations

import io
import pathlib
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for one run's outputs, under ``spark.checkpoint.dir``.

    That folder is shared by the whole cluster, unlike a machine's temporary
    folder; the path is new for every call, so no earlier output is reused.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`kept` writes within the block when it ends.

    For work that has written its results by then, such as one batch of a stream.
    """
    paths: list[str] = []
    token = _TEMPORARY.set(paths)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
        for path in map(hadoop.Path, paths):
            path.getFileSystem(conf).delete(path, True)


def kept(table: DataFrame, name: str) -> DataFrame:
    """The table, written to a new shared folder and read again, so that later steps never recompute it."""
    path = run_folder(table.sparkSession, name)
    if _TEMPORARY.get() is not None:
        _TEMPORARY.get().append(path)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()  # jobs that run side by side ship the code once


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Steps that run Python on executors (workbook encoding and decoding) need
    the package there; it is zipped once per Spark application into the
    shared checkpoint folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    with _SHIPPING:
        if sc.applicationId in _SHIPPED:
            return
        package = pathlib.Path(__file__).resolve().parent
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for f in sorted(package.rglob("*")):
                if f.is_file() and "__pycache__" not in f.parts:
                    z.write(f, f"{package.name}/{f.relative_to(package)}")
        target = qualified(spark, run_folder(spark, "code")) + f"/{package.name}.zip"
        fs, path = filesystem(target)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(path) as out:
            out.write(archive.getvalue())
        sc.addPyFile(target)
        _SHIPPED.add(sc.applicationId)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme; one without is completed as Spark would, by the cluster's default file system."""
    if "://" in path or path.startswith("file:"):
        return path
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toString()


def in_parallel(spark: SparkSession, jobs: list[Callable[[], object]], most: int = 8) -> None:
    """Run independent Spark jobs side by side, so that small ones do not wait for each other's last tasks."""
    with ThreadPoolExecutor(most) as pool:
        for done in [pool.submit(copy_context().run, inheritable_thread_target(spark)(job)) for job in jobs]:
            done.result()


def filesystem(path: str):
    """(pyarrow file system, path inside it) for a local path or a URI such as hdfs://...

    The path is taken as it is: a '%2F' in a file's name stays one.
    """
    import pyarrow.fs as pafs

    scheme, found, rest = path.partition("://")
    if found and scheme != "file":
        host, _, inside = rest.partition("/")
        fs, base = pafs.FileSystem.from_uri(f"{scheme}://{host}/")
        return fs, f"{base.rstrip('/')}/{inside}"
    return pafs.LocalFileSystem(), rest if found else path.removeprefix("file:")
