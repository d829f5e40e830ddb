"""LLM training data preparation: extraction, filtering, deduplication, mixing and packing.

Also provides corpus auditing with Merkle manifests, secret scanning and collocations.

Documents are DataFrames with a long `doc_id` and a string `text`. Pages have `url` and `html`
columns. Operators that add columns overwrite any with the same name and leave the rest unchanged.
Nothing else in the library depends on this package.
"""
