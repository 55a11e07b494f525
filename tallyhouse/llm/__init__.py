"""Text corpus preprocessing for language model training.

Most operators take a DataFrame of documents with a ``text`` column and, where documents must be identified,
an integer ``doc_id``. Others take pages, conversations or embeddings. Unless documented otherwise:

- a *word* is a sequence of non-whitespace characters, where whitespace is ASCII space and tab through carriage return;
- null text is treated as an empty string, and text is never truncated;
- other columns pass through, but an output column overwrites an input column of the same name;
- each duplicate row gets its own result, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need numpy and Arrow, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
