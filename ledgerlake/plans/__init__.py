"""Runnable jobs. Each takes a SparkSession and the folder holding the tables.

Parameters other than the folder have defaults, so every job can be called
as ``job(spark, folder)``; pass keyword arguments to choose another period,
tenant or table set.
"""
