"""Permanently erase users' events from a table so they cannot be recovered through time travel."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.tables.maintenance import purge_rows
from clickweir.tables.versioned import VersionedTable
from clickweir.workspace import materialize

log = logging.getLogger(__name__)


def erase_users(table: VersionedTable, user_ids: Sequence[int]) -> DataFrame:
    """Erase the users' rows and return erased and remaining counts per `action`.

    Old files written by this table instance are deleted. Any others are listed under `retired` in
    the table directory, and the erasure is only complete once the storage owner has deleted them.
    """
    is_target_user = F.col("user_id").isin(list(user_ids))
    erased_counts = materialize(
        table.read().filter(is_target_user).groupBy("action").count()
    )
    if (
        num_retired := purge_rows(table, is_target_user)
        .filter(F.col("status") == "retired")
        .count()
    ):
        log.warning(
            "%d files listed in %s/retired must still go",
            num_retired,
            table.location.path,
        )
    remaining_counts = (
        table.read().groupBy("action", "user_id").agg(F.count("*").alias("rows"))
    )
    return (
        erased_counts.unionByName(remaining_counts, allowMissingColumns=True)
        .groupBy("action")
        .agg(
            F.sum("count").alias("erased_rows"),
            F.sum("rows").alias("remaining_rows"),
            F.count("user_id").alias("remaining_users"),
        )
        .fillna(0)
    )
