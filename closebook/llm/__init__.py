"""Text preprocessing for language-model training: cleaning, scoring, mixing and tokenizing.

Each operator returns its input columns followed by its output columns. An input column with the
same name as an output column is replaced; no other name collisions can occur.
"""
