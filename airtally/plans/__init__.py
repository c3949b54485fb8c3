"""Built-in reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` follows the layout described by ``dataset.Dataset``. Reports that persist data write to
a new directory under ``spark.checkpoint.dir`` and return the stored result. Streaming reports
process all available records and then stop. Amounts are summed exactly and returned as doubles.
"""
