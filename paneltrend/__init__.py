"""Rolling least-squares trends over keyed daily counts, built on Spark DataFrames.

The package ingests daily CSV bulletins (fetched files, topic records or landed
JSON lines), normalises them into a typed panel of regional counts, fits a
15-record least-squares trend for every region, day and measure, appends the
results to a stats table and reports daily totals and per-region summaries.

Layout:

- ``functions``: column expressions (dates, codes, counts, JSON envelopes).
- ``sources``: readers and writers (bulletins, landing folder, topic, stats table, shapes).
- ``operators``: DataFrame-to-DataFrame operators (CSV cells, panel, trend, history, reports).
- ``plans``: whole jobs over a folder of tables, one function per report or job.
- ``streaming``: Structured Streaming jobs with checkpoints and idempotent sinks.
"""

__version__ = "0.1.0"
