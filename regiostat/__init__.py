"""regiostat: Spark jobs over delivered regional statistics files.

The library reads wide, semicolon-delimited text files (election results,
quarterly unemployment, recorded offences, hourly wages and a department
lookup), plain or zipped, as DataFrames of raw lines; parses them with
built-in Spark expressions; and builds reports, audits and live election-night
views from them.  Every function takes and returns DataFrames so that Spark's
optimizer plans the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
