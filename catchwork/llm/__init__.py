"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as empty, and long text is never truncated;
- every row is a document, so a repeated row is a duplicate, and `doc_id` may be non-unique or null;
- other columns are passed through, except that output columns overwrite input columns of the same name;
- an empty input produces an empty output.

Embeddings are rows with a `vec_id` and an array `embedding`. Their operators document how invalid vectors are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
