"""Jobs that turn raw text collections into language-model training data.

Each module holds one operator with a general interface (DataFrames in,
DataFrames or files out) and the thin report function that runs it over a
folder of tables.  Heavy text work runs inside Spark tasks on NumPy blocks of
bounded size (``packed_text``) or in native column expressions.
"""
