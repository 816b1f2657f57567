"""Operators that turn raw documents into training data for language models.

| Module | Purpose |
| --- | --- |
| `exact_dedup`, `jaccard_join` | exact and near-duplicate document detection |
| `line_dedup`, `substring_dedup` | line and substring deduplication |
| `language_id`, `toxicity`, `secret_scan` | language identification, toxicity detection and secret scanning |
| `decontamination` | detection of overlap with evaluation sets |
| `sharding`, `packing` | training shards and token sequence packing |
| `byte_bpe`, `token_alignment` | tokenization and token alignment between two tokenizers |
| `clustering` | embedding clustering |

`jobs` applies each operator to the tables in a source directory. See README.md in this package for how to run them.

Documents are a DataFrame with a bigint `doc_id` and a string `text`. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null `doc_id` sorts last.
- Rows with the same id and text are treated as one document, and each row gets that document's result.
- Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
- Empty input produces an empty result with the normal output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
