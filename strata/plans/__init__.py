"""Jobs: each reads its input tables from a data folder, composes operators and returns the
result as a DataFrame.  Every job has the signature ``job(spark, folder)``.

Jobs that must also persist something (a new table, text shards, a stream's sink) write it
under the session's shared folder (see :func:`strata.session.shared_dir`) and return what
they wrote, read back.
"""
