"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

Documents are rows with an integer `doc_id` and a `text` column. Null ids sort last, and null text
is treated as an empty string. Operators that return documents pass all other columns through
unchanged, regardless of their names; other operators ignore them.
"""
