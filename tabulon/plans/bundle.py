"""Scheduled runs that compute a set of reports and write each to its own folder.

A run writes report ``name`` to ``<out_dir>/<run_id>/<name>/<attempt>/`` and
then records it in the run's completion log.  Running again with the same
``run_id`` skips every report already recorded, so a run stopped by a lost
driver or a cancelled schedule resumes where it stopped.  Nothing is
overwritten or deleted: an attempt cut short leaves an unlisted folder and the
retry writes a fresh one.

Reports are submitted from several threads at once, so that small reports
fill the cluster while large ones run; Spark schedules their jobs side by side
(with ``spark.scheduler.mode=FAIR``, as :func:`tabulon.session.build_session`
sets it, no large report starves the others).
A report that fails does not stop the others: the run writes every report it
can and then raises :class:`ReportRunError` naming the failed ones.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tabulon.plans.catalog import ALL_REPORTS, HR_REPORTS
from tabulon.session import work_dir

Report = Callable[[SparkSession, str], DataFrame]

# Session setting that names the run to start or to resume.
RUN_ID_SETTING = "spark.tabulon.runId"

_LOG_SCHEMA = "report string, path string, rows bigint, finished_at timestamp_ntz"


class ReportRunError(RuntimeError):
    """Some reports of a run failed; the others are written and logged."""

    def __init__(self, run_dir: str, failures: Mapping[str, BaseException]):
        self.failures = dict(failures)
        names = ", ".join(sorted(failures))
        super().__init__(f"reports failed in {run_dir}: {names}; run again with the same run id to resume")
        self.__cause__ = next(iter(failures.values()))


def _completed(spark: SparkSession, log_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{log_dir}/*")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def run_reports(spark: SparkSession, root: str, reports: Mapping[str, Report], out_dir: str,
                run_id: str | None = None, parallelism: int = 8) -> DataFrame:
    """Compute ``reports`` over the tables in ``root`` and write each one; return the run log.

    The log has one row per written report: ``report``, ``path``, ``rows``
    and ``finished_at``.
    """
    run_dir = f"{out_dir.rstrip('/')}/{run_id or uuid.uuid4().hex}"
    log_dir = f"{run_dir}/_completed"
    log = _completed(spark, log_dir)
    done = set() if log is None else {r["report"] for r in log.select("report").distinct().collect()}

    def run_one(name: str) -> None:
        target = f"{run_dir}/{name}/{uuid.uuid4().hex}"
        reports[name](spark, root).write.parquet(target)
        rows = spark.read.parquet(target).count()
        entry = [(name, target, rows, datetime.datetime.now())]
        # Each completion goes to its own folder, so concurrent reports never share a commit.
        spark.createDataFrame(entry, _LOG_SCHEMA).coalesce(1).write.parquet(
            f"{log_dir}/{uuid.uuid4().hex}")

    pending = [name for name in reports if name not in done]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(run_one, name) for name in pending}
    failed = {name: f.exception() for name, f in futures.items() if f.exception() is not None}
    if failed:
        raise ReportRunError(run_dir, failed)
    return spark.read.schema(_LOG_SCHEMA).parquet(f"{log_dir}/*")


def _run_id(spark: SparkSession, run_id: str | None) -> str | None:
    return run_id or spark.conf.get(RUN_ID_SETTING, None)


def hr_report_bundle(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """One scheduled run of every HR report, written under the session's shared work folder.

    Called again with the same ``run_id``, or the same :data:`RUN_ID_SETTING`
    in the session, it goes on where a stopped run ended.  Without either,
    each call is a new run.
    """
    return run_reports(spark, root, HR_REPORTS, f"{work_dir(spark)}/report-runs/hr", _run_id(spark, run_id))


def reporting_bundle_run(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """One scheduled run of every batch report over all tables; resumes like :func:`hr_report_bundle`."""
    return run_reports(spark, root, ALL_REPORTS, f"{work_dir(spark)}/report-runs/all", _run_id(spark, run_id))
