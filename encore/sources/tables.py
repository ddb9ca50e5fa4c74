"""Path-based Parquet tables with a commit log.

A :class:`TableStore` keeps named groups of tables ("stages": the raw
snapshots, the clean snapshots, the star schema...).  Writing a stage puts
its tables into a fresh attempt folder, never over earlier data, and counts
the rows while writing (``DataFrame.observe``, no second pass).  The stage
becomes visible only when a line naming the attempt is appended to the
store's commit log, so:

* a stage stopped half-way is never read as complete (no log line);
* replacing a stage is atomic for readers (they switch to the new attempt
  when its line appears), across all tables of the stage at once;
* a validation can read a written attempt and refuse to commit it, leaving
  the previous attempt current.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import run_concurrently

_LOG_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("counts", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written,
    counted by an observation on the same pass."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)
    return int(obs.get["n"])


@dataclass(frozen=True)
class Attempt:
    stage: str
    attempt: str
    counts: dict[str, int]
    seq: int = 0


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet; any other
    failure must not pass for an empty log."""
    return error.getCondition() == "PATH_NOT_FOUND"


class TableStore:
    """Stages of Parquet tables under ``root`` with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _entries(self, stage: str) -> list:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(self._log_path)
            return log.where(F.col("stage") == stage).orderBy(F.col("seq").desc()).limit(1).collect()
        except AnalysisException as error:
            if missing_path(error):
                return []
            raise

    def latest(self, stage: str) -> Attempt | None:
        """The most recently committed attempt of ``stage``, if any."""
        rows = self._entries(stage)
        if not rows:
            return None
        r = rows[0]
        return Attempt(r.stage, r.attempt, json.loads(r.counts), r.seq)

    def is_committed(self, stage: str) -> bool:
        return self.latest(stage) is not None

    def path(self, stage: str, attempt: str, name: str) -> str:
        return f"{self.root}/{stage}/{attempt}/{name}"

    def write(self, stage: str, tables: Mapping[str, DataFrame | Callable[[], DataFrame]], fmt: str = "parquet",
              *, extend: Attempt | None = None, **options: str) -> Attempt:
        """Write the tables of a new, not yet committed, attempt (or add them
        to the uncommitted attempt ``extend``).  The tables are written by
        concurrent jobs; one given as a function is built beside the others."""
        attempt = extend.attempt if extend is not None else uuid.uuid4().hex[:12]
        counts = run_concurrently({
            name: (lambda df=df, name=name: write_counted(df() if callable(df) else df, self.path(stage, attempt, name), fmt, **options))
            for name, df in tables.items()})
        previous = dict(extend.counts) if extend is not None else {}
        return Attempt(stage, attempt, {**previous, **{name: counts[name] for name in tables}})

    def commit(self, attempt: Attempt) -> Attempt:
        """Make a written attempt the current version of its stage."""
        return self.commit_together([attempt])[0]

    def commit_together(self, attempts: Sequence[Attempt]) -> list[Attempt]:
        """Make the attempts of several stages current, all or none of them."""
        now = time.time_ns()
        done = [Attempt(a.stage, a.attempt, a.counts, now + i) for i, a in enumerate(attempts)]
        lines = [F.struct(F.lit(a.stage).alias("stage"), F.lit(a.attempt).alias("attempt"), F.lit(a.seq).alias("seq"),
                          F.lit(json.dumps(a.counts)).alias("counts")) for a in done]
        one_file = self.spark.range(0, 1, numPartitions=1)
        one_file.select(F.inline(F.array(*lines))).write.mode("append").json(self._log_path)
        return done

    def write_and_commit(self, stage: str, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]) -> Attempt:
        return self.commit(self.write(stage, tables))

    def read(self, attempt: Attempt, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(attempt.stage, attempt.attempt, name))

    def read_current(self, stage: str, names: Sequence[str],
                     schemas: Mapping[str, T.StructType] | None = None) -> dict[str, DataFrame]:
        """The tables of the current attempt of ``stage``."""
        attempt = self.latest(stage)
        if attempt is None:
            raise FileNotFoundError(f"no committed {stage} tables under {self.root}")
        schemas = schemas or {}
        return {n: self.read(attempt, n, schemas.get(n)) for n in names}
