"""Text operators for training-data corpora: filtering, deduplication, extraction and packing.

Nothing else in the library imports this subpackage.  Every operator takes and
returns DataFrames; the modules say how each treats nulls, empty texts and
repeated rows.
"""
