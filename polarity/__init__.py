"""Review-sentiment text classification as Spark jobs.

The package turns a labelled review corpus into clean training examples,
tokenizes and embeds it, trains and tunes linear classifiers with MLlib,
evaluates stored model outputs exactly, turns job logs into experiment
tables, gates and registers models, and scores files in batch or as they
arrive with Structured Streaming.

Subpackages:

* ``sources``   -- reading and writing tables, CSV, reports and models
* ``functions`` -- Column expressions shared by the operators
* ``operators`` -- DataFrame-in, DataFrame-out building blocks
* ``streaming`` -- Structured Streaming jobs
* ``plans``     -- end-to-end jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
