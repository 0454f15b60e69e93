"""Streaming queries that incrementally update stored tables as files arrive.

Each query processes any new files, then returns its table. Rerun it with the same ``output_dir``
to resume. No watermarks are used, because late-arriving rows must always be included.

``results_sql`` defines the expected final results in DuckDB SQL, which the tests compare against.
"""
