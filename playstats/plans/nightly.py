"""The whole batch flow for one data folder, in dependency order.

Catalog ingest (land, profile, clean, check, load bronze), plays ingest,
the model build with its tests, the churn job and the exploration report.
Each step is the job of its own module; this function only orders them and
stops at the first gate that fails when asked to.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playstats.operators import quality
from playstats.plans import churn, exploration, ingest, warehouse
from playstats.plans.context import PlayData

log = logging.getLogger(__name__)


@dataclass
class NightlyResult:
    catalog: ingest.CatalogIngestResult
    events_loaded: int
    build: warehouse.ModelBuild
    churn: churn.ChurnRun | None
    report: dict


def run_nightly(spark: SparkSession, data_dir: str, root: str, strict_models: bool = False,
                with_churn: bool = True) -> NightlyResult:
    """Run every batch job over ``data_dir``, writing below ``root``.

    The catalog gate always stops the flow before anything is loaded. The
    model tests stop it before the churn and exploration steps only when
    ``strict_models`` is set (raw plays fail some tests by design).
    """
    data = PlayData(spark, data_dir)
    catalog = ingest.run_catalog_ingest(spark, data.path(data.CATALOG), f"{root}/catalog")
    events = ingest.run_events_ingest(spark, data.path(data.EVENTS), f"{root}/events")
    build = warehouse.run_model_build(data, f"{root}/warehouse", strict=strict_models)
    failed = quality.failed_checks({"models": build.tests})
    if failed:
        log.warning("model tests failed: %s", ", ".join(failed))
    churn_run = churn.run_churn_job(data.plays, f"{root}/churn") if with_churn else None
    report = exploration.run_exploration_report(data.plays, f"{root}/exploration")
    return NightlyResult(catalog, events.loaded_rows, build, churn_run, report)
