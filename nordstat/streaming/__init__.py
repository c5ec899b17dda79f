"""Structured Streaming jobs over landed tables.

Every query keeps its progress in a checkpoint folder (``spark.checkpoint.dir``
when the session names one) and writes its result through sinks that are
safe to replay: the exactly-once file sink, or ``foreachBatch`` steps that
are idempotent per micro-batch and commit through ``TableStore``.
"""
