"""Preparation of text corpora for language-model training.

Each module holds one operator (``DataFrame -> DataFrame``) and the job that applies it to the
tables of a data folder:

* ``ngram_join``      -- near-duplicate documents by the Jaccard distance of their word shingles
* ``vector_join``     -- near-duplicate embeddings by cosine
* ``secret_scan``     -- credentials in text
* ``token_counts``    -- token counts that follow edits without encoding whole texts again
* ``decontamination`` -- benchmark items inside documents
* ``repeats``         -- long passages that repeat across documents
* ``packing``         -- documents packed into training sequences
* ``toxicity``        -- toxic spans and document scores
* ``personal_data``   -- e-mail addresses, phone, card and account numbers
* ``resampling``      -- importance resampling towards good text
* ``conversations``   -- cheapest repair of conversations with lost, blank, repeated or mislabelled turns
* ``licenses``        -- licence notices, complete or in part
* ``whitening``       -- principal components of embeddings, scaled to equal spread

``text``, ``components``, ``matches`` and ``staging`` hold what they share.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
