"""Batch jobs: each reads its inputs, composes operators, stores what it should and returns a table.

Jobs take the session first, then their input paths. Those that store something take an
``output_dir`` (see ``reelrank.storage.outputs``). A module ``<name>_sql`` restates the results of
the jobs in ``<name>`` as plain DuckDB SQL, against which the tests check them.
"""
