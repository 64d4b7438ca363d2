"""Text corpus preprocessing for language model training.

Row-level operators add columns to their input, overwriting columns with the same name and passing
all others through unchanged. Operators that compare rows return only ids and result columns.
Nothing else in the library depends on this package.
"""
