"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

Every operator that runs Python on executors lowers ``spark.sql.execution.arrow.maxBytesPerBatch`` to 3 MiB for the rest
of the session, unless it has been set explicitly.
"""
