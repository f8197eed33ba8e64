"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with a string column `text`. Some also need an integer `doc_id`, `source` or
`lang`. Unless its docstring says otherwise, an operator returns every input row once, with columns added; an
added column replaces an input column of the same name, and all other columns pass through unchanged.
"""
