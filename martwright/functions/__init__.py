"""Column expressions shared by operators and plans. All are built-in Spark
functions except the Unicode city normal form, an Arrow-batched pandas UDF."""
