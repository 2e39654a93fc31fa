"""Preparing text collections for language-model training: duplicates, filters, search, mixing, packing.

Every operator takes and returns DataFrames.  Functions that read named
tables take ``(spark, root)`` like the reports in :mod:`tabulon.plans`.
"""
