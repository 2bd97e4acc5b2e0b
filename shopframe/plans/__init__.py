"""Entry points: ``(spark, base, **params) -> DataFrame``.

Each reads the raw shop tables under ``base`` with declared schemas, runs
one operator and, where the job has outputs of its own (snapshots, exports,
quarantine tables), writes them under the session's shared work folder.
"""
