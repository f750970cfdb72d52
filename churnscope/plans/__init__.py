"""Compositions of the operators: the clean layers, the batch run, the SQL
layer and the reconciliation run."""
