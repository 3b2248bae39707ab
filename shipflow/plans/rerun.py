"""Rerun the prepare or reconcile job for chosen batch dates.

When a date's sheets or replies change (a late sheet, a corrected file), the
jobs run again over that date's inputs only, read with a batch-date filter
that prunes everything else, and their outputs replace that date's
partitions; other dates' outputs stay as they are.  The file index of a
rerun date is replaced even when it becomes empty, and so is every other output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.plans import prepare, reconcile
from shipflow.sources.tables import Tables


def _on(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    return df.filter(F.col("batch_date").isin(*dates))


def rerun_prepare(t: Tables, dates: Sequence[date], out_root: str) -> prepare.MultiPrepare:
    """Prepare the given dates again and replace their outputs under ``out_root``."""
    job = prepare.prepare_multi(_on(t.sheet_files, dates), _on(t.order_lines, dates),
                                t.sku_catalog, t.surcharge_zips)
    prepare.write_prepare(job, out_root)
    return job


def rerun_reconcile(t: Tables, dates: Sequence[date], out_root: str) -> DataFrame:
    """Reconcile the given dates again and replace their tracked orders under ``out_root``."""
    tracked = reconcile.reconcile_multi(
        _on(t.sheet_files, dates), _on(t.order_lines, dates), t.sku_catalog, t.surcharge_zips,
        _on(t.label_tracking, dates), _on(t.water_tracking, dates),
    )
    reconcile.write_reconciled(tracked, _on(t.sheet_files, dates), out_root)
    return tracked
