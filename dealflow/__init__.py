"""dealflow: Spark analytics for tables of dated, overlapping deal reports.

Reports about business deals (licences, acquisitions, funding rounds) arrive
as raw sheet rows, CSV exports and workbooks. The library cleans them,
filters them by period, technology and search pattern, consolidates duplicate
reports into one row per deal and computes the dashboard's metrics, trends,
rankings, timelines and exports, all as lazy DataFrame operations.

Subpackages:
    functions   column expressions (cleaning, parsing, rounding, wrapping)
    operators   DataFrame -> DataFrame operators
    sources     readers and writers (tables, landing files, snapshots, CSV)
    plans       the named queries and jobs, each a function of (spark, root)
    streaming   incremental versions of the snapshot, change merge and counts
"""

__version__ = "0.1.0"
