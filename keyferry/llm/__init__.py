"""Prepare text corpora for training language models: filter, deduplicate, score and tokenize.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`, under these rules:

- Null text is treated as an empty string.
- Rows with a null `doc_id` cannot be referenced, so they are dropped.
- Rows are deduplicated by `doc_id`, keeping the one with the maximum `text`.
- Other columns are ignored, regardless of their names. Empty input produces an empty result.

Words and n-grams are compared by 64-bit hashes. Intermediate tables are written to
`spark.checkpoint.dir`, so losing an executor only requires rerunning its active tasks.
"""
