"""Generic warehouse operators over DataFrames. Each returns a lazy DataFrame
(surrogate keys excepted: they materialize once, see ``keys``)."""
