"""Text preprocessing for LLM training: filtering, deduplication, packing and archiving.

The operators take DataFrames with standard column names (`doc_id`, `text`, `source`, or `page_id`,
`url`, `html`). Unless a docstring says otherwise, null text is treated as empty, text is never
truncated, each input row gets its own result even if it is a duplicate or has a null ID, empty
input produces empty output, and extra columns are ignored regardless of their names.

Nothing else in the library depends on this package.
"""
