"""Sources and sinks: stored tables, CSV feeds, staging tables and durable writes."""

from vantage.sources.bucketed_store import BucketedStore
from vantage.sources.csv_files import LoadResult, load_csv_table, read_csv_typed
from vantage.sources.sinks import write_table
from vantage.sources.staging import StagingTable
from vantage.sources.state_table import CurrentStateTable
from vantage.sources.tables import create_view, drop_view_if_exists, named_subquery, read_table, scan_table

__all__ = [
    "BucketedStore",
    "CurrentStateTable",
    "LoadResult",
    "StagingTable",
    "create_view",
    "drop_view_if_exists",
    "load_csv_table",
    "named_subquery",
    "read_csv_typed",
    "read_table",
    "scan_table",
    "write_table",
]
