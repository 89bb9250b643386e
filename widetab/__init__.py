"""widetab: supervised learning on wide numeric tables and sampled signals, on Spark.

Sub-packages:

- ``sources``   typed readers of the task tables, label cleaning, submission and table writers
- ``functions`` column expressions shared by the operators (argmax, one-hot, NaN handling, ...)
- ``operators`` DataFrame-to-DataFrame building blocks: fitted column statistics, feature
                ranking, repeatable sampling, metrics, ensemble combination, ECG features
- ``models``    distributed learners (histogram trees, data-parallel networks, neighbours,
                naive Bayes, kernel approximations)
- ``plans``     the end-to-end jobs, each a function ``(spark, table_dir) -> DataFrame``
- ``streaming`` incremental versions of the training-log and ensemble jobs
"""

__version__ = "0.1.0"
