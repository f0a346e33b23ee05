"""Gradient-boosted trees, trained with Spark aggregations over a binned copy of the training table.

Feature selection retrains on the same table dozens of times, so the table is binned once and independent models share
scans of it. Training is deterministic given the rows, settings and seed: bin edges are exact quantiles, row sampling is
hash-based, and sums use integer arithmetic, so results do not depend on partitioning or cluster configuration.
"""
