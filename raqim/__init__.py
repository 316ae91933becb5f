"""raqim: stylometry and machine-text detection on Apache Spark.

The package is organised by role:

* ``raqim.functions`` - column expressions: the text patterns and scalar helpers.
* ``raqim.sources``   - reading tables and CSV folders, writing CSV outputs and reports.
* ``raqim.operators`` - DataFrame-to-DataFrame operators: corpus cleaning, stylometric
  features, lexicon lookups, word statistics, TF-IDF, detectors and their metrics.
* ``raqim.plans``     - named queries over a folder of tables and the batch jobs with
  their command-line entry points.
* ``raqim.streaming`` - Structured Streaming sources, scoring and sinks.
"""

__version__ = "0.1.0"
