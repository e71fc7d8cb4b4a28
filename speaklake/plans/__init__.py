"""Query plans: each public function builds one report or table as a DataFrame.

Functions named after a report take `(spark, root, **params)` where `root` is the folder of the
raw tables; the `build_*` functions take DataFrames and hold the logic.
"""
