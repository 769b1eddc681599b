"""vaultline: a retail bank's landing feeds turned into bronze, silver and gold tables on Apache Spark.

See ``vaultline.jobs`` for the runnable jobs and ``vaultline.plans.pipeline.Batch`` for the batch.
"""

__version__ = "0.1.0"
