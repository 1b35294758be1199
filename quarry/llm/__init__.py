"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames: repeated-passage removal, near
duplicates, chat formatting, line removal, vector search, quality rules,
personal data, source mixing, byte-pair encoding and language identification.
:mod:`quarry.llm.jobs` applies them to the tables of a data folder.

Functions that run inside tasks travel by value, so workers do not need this
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
