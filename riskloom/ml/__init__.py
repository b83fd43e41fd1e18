"""Fitted preprocessing, default classifiers and related experiments, built on MLlib."""
