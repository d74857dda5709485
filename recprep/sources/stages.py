"""Saved stages: Parquet outputs that cut lineage and survive lost executors.

Pipelines save each stage as Parquet and read it back, so later stages start
from files instead of recomputing the lineage, and a rerun can reuse stages
that completed.  Scratch data (index materialisation, iterative algorithms)
goes under the session's checkpoint directory, which on a cluster must be a
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    Reads ``spark.checkpoint.dir`` from the session.  Only in local mode, and
    only when it is unset, a fresh temporary folder is used instead; on a
    cluster an unset directory is an error, because machine-local folders are
    lost with their executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="recprep-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint directory for this run's scratch outputs."""
    return "/".join([checkpoint_root(spark).rstrip("/"), *parts])


def lasting_dir(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """A folder that later sessions find again, per name and per input folder.

    It lies directly in the folder that ``spark.checkpoint.dir`` names.  The
    session's own checkpoint directory is a new folder inside that one every
    time, so nothing kept there could be resumed.  Only where the setting is
    missing, the session's directory is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return f"{root.rstrip('/')}/{kind}/{name}-{tag}"


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """Default output folder of a job."""
    return lasting_dir(spark, "jobs", name, source)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, saved as Parquet in the shared checkpoint folder and read back.

    Later plans start from the files, so a lost executor costs no more than
    its own tasks, and each plan reads only the columns it uses.
    """
    path = work_dir(df.sparkSession, f"rows-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_stage(df: DataFrame, path: str, files: int | None = None, partition_by=None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet.

    ``files`` asks for that many data files (a shuffle into ``files``
    partitions; nothing is funnelled through ``coalesce``).  Without it the
    write is as parallel as the data.
    """
    if files is not None:
        if files < 1:
            raise ValueError("files must be at least 1")
        df = df.repartition(files)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stored_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of a dataset, none if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stage_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet output (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def input_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file under ``path`` is added, removed or rewritten.

    Only file names, sizes and times are read, not the contents.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = files.select(F.xxhash64("path", "modificationTime", "length").alias("file"))
    found = each.agg(F.count(F.lit(1)).alias("files"), F.bit_xor("file").alias("state")).first()
    return f"{found.files} files, state {found.state}"


class StagedRun:
    """The stages of one job run, saved under ``root`` so that a stopped run goes on where it ended.

    ``root/progress`` lists the stages completed so far and what they were
    computed from.  A stage is reused only if the run before had the same
    ``inputs`` (tables and parameters), was stopped before its end, and had
    completed this stage; once a stage is computed anew, so are all after it.
    """

    FINISHED = "finished"

    def __init__(self, spark: SparkSession, root: str, inputs: str) -> None:
        self.spark, self.root, self.inputs = spark, root, inputs
        self.log = f"{root}/progress"
        rows = spark.read.parquet(self.log).collect() if stage_complete(spark, self.log) else []
        stages = {r.stage for r in rows}
        same = self.FINISHED not in stages and all(r.inputs == inputs for r in rows)
        self.reusable = stages if same else set()
        self.done: list[str] = []
        self.rebuilding = False

    def _save_progress(self) -> None:
        rows = [(self.inputs, stage) for stage in self.done]
        write_stage(self.spark.createDataFrame(rows, "inputs string, stage string").coalesce(1), self.log)

    def stage(self, name: str, build, files: int | None = None) -> DataFrame:
        """The saved rows of a stage; ``build()`` computes them if they cannot be reused."""
        path = f"{self.root}/{name}"
        reuse = not self.rebuilding and name in self.reusable and stage_complete(self.spark, path)
        if not reuse:
            if not self.rebuilding:
                # From here on the old list no longer tells what the folders hold.
                self.rebuilding = True
                self._save_progress()
            write_stage(build(), path, files=files)
        self.done.append(name)
        if not reuse:
            self._save_progress()
        return self.spark.read.parquet(path)

    def finish(self) -> None:
        """Mark the run as complete: the next one computes every stage anew."""
        self.done.append(self.FINISHED)
        self._save_progress()


def stage_roundtrip(df: DataFrame, path: str, files: int = 1) -> DataFrame:
    """Write ``df`` to ``path`` as exactly ``files`` Parquet files, replacing old content, and read it back.

    Exactly ``files`` files requires every output partition to be non-empty;
    rows are spread round-robin, so that holds whenever there are at least
    ``files`` rows.
    """
    write_stage(df, path, files=files)
    return df.sparkSession.read.schema(df.schema).parquet(path)
