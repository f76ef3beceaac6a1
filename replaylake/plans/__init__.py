"""The site's batch reports and jobs.

Each takes a Spark session and a `source` (a directory of tables or an open snapshot) and returns
a DataFrame. Jobs that write data also take an `output_dir`, where they publish a snapshot.
"""
