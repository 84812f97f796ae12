"""Operators that prepare a text corpus for training language models.

quality     filters low-quality lines and rejects documents that lose too much content
simhash     groups near duplicates by fingerprint and keeps one document per group
minhash     groups near duplicates by the exact similarity of their shingle sets
pii         detects and redacts personal data
toxicity    scores texts after normalizing leetspeak, spacing and repetition
urls        allows or blocks URLs using rules and character-level models
divergence  measures the divergence between the word distributions of sources
mixing      mixes sources to target weights in fixed-length blocks
sharding    sorts documents into shards of equal byte size
bpe         encodes and decodes texts with a byte-level vocabulary
chat        parses raw transcripts into turns and renders them in a uniform format
repair      detects errors in conversations and repairs their role order
neighbors   runs nearest neighbor search on embeddings using learned partitions
queries     applies each operator to its table in a data directory

Nothing else in the library imports this package. Its code is pickled by value and shipped with the tasks, so
executors only need its dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
