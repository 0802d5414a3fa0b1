"""Predefined queries over a snapshot.

Each takes a session and ``sf_dir``, the snapshot folder, and returns a DataFrame. Snapshots are read-only:
queries write only to scratch space, which lasts until the application ends. To persist a job's outputs, call it
through ``tillcast.plans`` or ``tillcast.streaming`` with your own output folders.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
