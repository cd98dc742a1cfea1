"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. They handle edge
cases consistently: null text is treated as empty, rows with a null id are dropped, empty input
yields empty output, and extra columns never affect the result, regardless of their names.
"""
