"""Operators that prepare web text for language-model training, each a Spark job over DataFrames."""
