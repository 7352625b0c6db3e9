"""Predefined queries over a data directory, with one package per subject area.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables also take an
optional `target` directory, which defaults to a new directory under `spark.checkpoint.dir`.

Queries that can be expressed in plain SQL have a reference `.sql` file of the same name in their
package. Other `.sql` files provide the ground truth for evaluating estimates and models. The tests
run them all in DuckDB and compare the results.
"""
