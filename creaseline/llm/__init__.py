"""Text corpus preprocessing for language model training.

Most operators take a DataFrame of documents with an integer `doc_id`, a `text` and, where
relevant, a `source`. Extra columns do not affect them: each is ignored, passed through, or
overwritten by an output column of the same name. Empty input always produces an empty DataFrame
with the usual output schema.

Nothing else in the library imports this package, which also requires `xxhash`, `zstandard`,
`tokenizers` and `sentencepiece`.
"""
