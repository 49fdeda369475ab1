"""Where jobs keep the tables they write: a run folder under the shared checkpoint directory.

On a cluster, `spark.checkpoint.dir` names a folder every executor can reach
(HDFS, S3, ...); written tables there cut lineage and survive lost executors.
Only a local-mode session without that setting gets a private folder of its
own, which is then also registered as the checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
#: Session setting that names a lasting folder for what jobs publish.
OUTPUT_SETTING = "listlens.output"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set up locally when unset in local mode."""
    root = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getConf().get(_CONF_KEY, None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="listlens-")
        spark.conf.set(_CONF_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        f"{_CONF_KEY} is not set; jobs that write tables need a shared folder on a cluster"
    )


def job_folder(spark: SparkSession, job: str) -> str:
    """The folder of a job's output: below listlens.output, the same in each run, if that is set.

    There a stream resumes.  Otherwise it is a fresh folder for this run.
    """
    output = spark.conf.get(OUTPUT_SETTING, None)
    return f"{output.rstrip('/')}/{job}" if output else run_folder(spark, job)


def edition_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for what this run publishes, in the job's folder.

    Editions are named by their time in UTC: the last by name is the current one.  Earlier
    ones stay, so a reader never meets a half-replaced table.
    """
    return f"{job_folder(spark, job)}/edition={dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a job has completely written a table to the folder path."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def written_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders of a pattern that hold a completely written table, by name."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern, "_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def replace_file(text: DataFrame, path: str) -> None:
    """Put the rows of a one-partition table with one text column into the file at path.

    They are written to a new folder beside it and moved there in one step, which takes the
    place of an earlier version; on an object store without renames this is a copy. If
    anything fails, the earlier version stays.
    """
    spark = text.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    staged = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_staged-{uuid.uuid4().hex[:12]}")
    text.write.text(staged.toString())
    files = target.getFileSystem(conf)
    try:
        part = files.globStatus(jvm.org.apache.hadoop.fs.Path(staged, "part-*"))[0].getPath()
        overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf).rename(files.makeQualified(part), files.makeQualified(target), overwrite)
    finally:
        files.delete(staged, True)
