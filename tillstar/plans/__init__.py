"""Business logic, with one package per domain.

In each package, ``jobs`` contains the entry points, which take ``(spark, data_dir, settings)``, read their inputs
and publish their outputs. The other modules contain the transformations that the jobs use. Each ``.sql`` file is
the plain SQL equivalent of the job with the same name.
"""
