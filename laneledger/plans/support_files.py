"""Write support files containing the detail rows for days with alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from laneledger.operators.outages import support_rows
from laneledger.sinks.outputs import OutputFolder, SavedTable
from laneledger.sources.feeds import Feed
from laneledger.sources.tables import TABLE_NAMES

# For each feed, the column in its prepared rows that corresponds to an alert's series.
SERIES_COLUMNS = {Feed.TRIPS: "trip_def_id", Feed.TRANSACTIONS: "direction"}


def save_support_files(
    output: OutputFolder,
    feed: Feed,
    prepared: DataFrame,
    alerts: DataFrame,
    all_dates: bool = False,
) -> SavedTable:
    """Save the prepared trips or transactions for `alerts` to `support/feed=.../date=...`.

    The full day is saved for each affected series, so analysts can see the hours around an outage.
    With `all_dates`, days without alerts are included too. A rerun overwrites all of the feed's
    support files, removing any that no longer correspond to an alert.
    """
    detail_df = support_rows(prepared, SERIES_COLUMNS[feed], alerts, all_dates)
    return output.save(f"support/feed={TABLE_NAMES[feed]}", detail_df, by_date=True)
