"""Operators that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames:

* ``language_id``    byte convolutional network that names a document's language
* ``line_dedup``     removes lines that many sites share
* ``simhash``        groups documents whose SimHash fingerprints nearly agree
* ``decontaminate``  finds benchmark items inside documents
* ``packing``        packs token pieces into fixed-length training sequences
* ``sharding``       cuts ordered groups into shards of minimal largest size
* ``quality_rules``  rule cascade ordered by rejection per cost
* ``secret_scan``    credentials, told apart from widely copied examples
* ``pseudo_likelihood``  scores documents with a bidirectional window network
* ``importance``     draws documents that resemble a target, by a distributed radix sort
* ``filter_audit``   what filters remove in every order, from survivors of their subsets
* ``byte_bpe``       token ids of a corpus, each distinct word encoded once, and back
* ``preferences``    renders chosen and rejected conversations as masked pairs

``queries`` applies them to a folder of tables. Tasks carry this package's
functions with them, so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
