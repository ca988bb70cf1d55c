"""Predefined queries over a directory of the standard tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Streaming queries process all available
input and return the final state. Given a ``job_folder``, a query resumes from the state that earlier runs saved there.
Otherwise it writes to a new folder under ``spark.checkpoint.dir``. To run a stream continuously, use the underlying
jobs directly.
"""
