"""Re-delivered export files merged into the staged records.

Each delivery (``batch_id``) is the complete new version of one file.  For
every re-delivered file the latest delivery wins (ties to the larger batch
id) and replaces all earlier records of that file.  The winner table
has one row per re-delivered file; Spark broadcasts it while it is small, and
the staged records and deliveries are then filtered where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcube.operators import materialize
from pedalcube.schemas import STAGING_COLUMNS
from pedalcube.sources.staged_files import first_deliveries, take_in


def latest_deliveries(resend: DataFrame) -> DataFrame:
    """The winning batch of each re-delivered file name, with its time."""
    latest = F.max(F.struct("delivered_at", "batch_id"))
    return resend.groupBy("file_name").agg(latest.alias("latest")).select("file_name", "latest.*")


def merge_resent(staged: DataFrame, resend: DataFrame, new: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Staged records with re-delivered files replaced by their latest delivery, and the delivery held of each file.

    Of the records in ``new``, those of files that neither of the others has are added.
    """
    winners = materialize(latest_deliveries(resend))
    kept = staged.select(*STAGING_COLUMNS).join(winners.select("file_name"), "file_name", "left_anti").select(*STAGING_COLUMNS)
    fresh = resend.join(winners, ["file_name", "batch_id"], "left_semi").select(*STAGING_COLUMNS)
    first = materialize(first_deliveries(staged)).join(winners.select("file_name"), "file_name", "left_anti")
    deliveries = winners.select("file_name", "delivered_at", "batch_id").unionByName(first)
    if new is not None:
        deliveries = materialize(deliveries)
        unseen = new.select(*STAGING_COLUMNS).join(deliveries.select("file_name"), "file_name", "left_anti").select(*STAGING_COLUMNS)
        kept, deliveries = kept.unionByName(unseen), deliveries.unionByName(first_deliveries(unseen))
    return kept.unionByName(fresh), deliveries


def store_merged(staged: DataFrame, resend: DataFrame, path: str, new: DataFrame | None = None) -> DataFrame:
    """The merged staging table at ``path``; only files with a delivery not yet taken in are written."""
    return take_in(*merge_resent(staged, resend, new), path)
