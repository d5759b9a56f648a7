"""Preconfigured entry points for every job and report. Each plan takes a Spark session and a data directory.

The data directory contains the input tables listed in ``rateloom.sources.landed``. Plans that write output use a
new directory under ``spark.checkpoint.dir`` and return the data read back from it. To write to permanent locations,
call the jobs in ``rateloom.jobs`` and ``rateloom.streaming`` directly, or use the CLI.
"""
