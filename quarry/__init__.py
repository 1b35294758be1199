"""quarry: table and document analytics as composable PySpark jobs.

Five areas, each a set of ``DataFrame -> DataFrame`` operators plus the jobs
that read, compose and write them:

* profile   - per-column statistics, categorical values, profile text
* trend     - one-condition filters and bounded scatter summaries
* cleaning  - missing values, duplicates, phone/email/date formats, variants
* modeling  - MLlib classification, regression and k-means with hold-out metrics
* retrieval - document text, chunks, lexical embeddings, exact top-k search,
              extractive answers and conversation context

Operators live in :mod:`quarry.operators`, column expressions in
:mod:`quarry.functions`, readers in :mod:`quarry.sources`, jobs over a data
folder in :mod:`quarry.plans` and continuous versions in :mod:`quarry.streaming`.
"""

__version__ = "0.1.0"
