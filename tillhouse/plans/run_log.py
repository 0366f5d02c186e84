"""Audit log of affected and total row counts per table for each job run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.model.table import BIGINT, INT, TEXT, TIMESTAMP, Field, Table
from tillhouse.sources.database import Database
from tillhouse.sources.threads import run_concurrently

RUN_LOG = Table(
    "run_log",
    (
        Field("run_no", INT, required=True),
        Field("job", TEXT, required=True),
        Field("step_no", INT, required=True),
        Field("table_name", TEXT, required=True),
        Field("affected_rows", BIGINT, required=True),
        Field("stored_rows", BIGINT, required=True),
        Field("logged_at", TIMESTAMP, required=True),
    ),
)


class RunLog:
    """Audit log for one job run. `run_no` is the database's last logged run number plus one."""

    def __init__(self, database: Database, job: str):
        self._database = database
        self._job = job
        self._step_numbers = count(1)
        self.run_no = 1
        if database.exists(RUN_LOG):
            self.run_no += database.read(RUN_LOG).agg(F.max("run_no")).first()[0] or 0

    def record(self, steps: Mapping[Table, DataFrame]) -> DataFrame:
        """Log completed steps. `steps` maps each table to the persisted rows the step affected.

        Returns the new log rows.
        """
        spark = self._database.spark
        table_counts, *affected_counts = run_concurrently(
            spark,
            partial(self._database.row_counts, *steps),
            *(df.count for df in steps.values()),
        )
        entries = {
            "step_no": [next(self._step_numbers) for _ in steps],
            "table_name": list(table_counts),
            "affected_rows": affected_counts,
            "stored_rows": list(table_counts.values()),
        }
        run_metadata = {
            "run_no": F.lit(self.run_no),
            "job": F.lit(self._job),
            "logged_at": timestamp_literal(),
        }
        log_df = spark.createDataFrame(pa.table(entries)).withColumns(run_metadata)
        return self._database.append(RUN_LOG, log_df.coalesce(1))
