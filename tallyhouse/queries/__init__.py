"""Self-contained ``(spark, data_dir)`` entry points for every job, configured for the sample app.

``data_dir`` is a landing folder. Jobs that write data use a new warehouse inside the shared folder and
return the rows read back from it. Each module has a companion ``<module>_sql`` that computes the same
results in DuckDB SQL over the raw tables; the tests compare the two.
"""
