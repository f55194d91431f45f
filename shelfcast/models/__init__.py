"""Forecasting models trained on the full dataset with Spark.

Linear models and random forests use Spark ML. Its gradient-boosted trees support neither median nor count
objectives, so boosted trees are built from per-task histograms of binned features that Spark aggregates by key.
"""
