"""Text corpus preparation for language model training: filtering, deduplication and packing.

Most operators scan their input documents more than once, so pass them materialized DataFrames.
"""
