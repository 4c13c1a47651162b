"""Ten studies of the factors that influence match outcomes.

Each `run` function returns the study's main result table and writes its chart data to the given
warehouse.
"""
