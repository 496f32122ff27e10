"""DataFrame transformations that return DataFrames or small fitted values, independent of input and output paths."""
