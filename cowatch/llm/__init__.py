"""Operators that turn a text corpus into training data for language models.

They take *documents*, a DataFrame with `doc_id bigint` and `text string`, and follow these conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- A word is a sequence of characters other than ASCII whitespace.
- Extra columns never affect the result. Any that share a name with an output column are overwritten.
- Empty input produces an empty result with the usual schema.

Operators that compute statistics scan their input more than once, so it should be a stored table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need the tokenizer libraries but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
