"""Named jobs: each reads the stored tables from a data folder and returns its result frame.

A job takes ``(spark, data_dir)`` plus optional parameters. Jobs that store results write them
under the session's shared folder (see ``lorekeep.session.shared_dir``) unless given a path.
Next to some jobs is reference SQL stating the same result over tables registered as views.
"""
