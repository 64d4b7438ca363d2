"""PII detection and masking with weak supervision, using only built-in Spark functions.

``candidates`` extracts candidate spans, ``labelers`` votes on them, ``model`` estimates each
labeler's reliability from the votes and trains a span classifier, and ``spans`` applies it.
"""
