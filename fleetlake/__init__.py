"""fleetlake: Spark jobs for sensor fleets, card payments, service telemetry and gateway logs.

Every job is a function from DataFrames to DataFrames built on the DataFrame API, so
Catalyst plans it, prunes columns, pushes filters to the Parquet scan and picks join
strategies from table sizes. Jobs that read tables take the folder holding them as an
argument; jobs that write take (or derive) an output folder and never delete anything
they did not create in the same run.
"""

__version__ = "0.1.0"
