"""Generic DataFrame transformations.

None of them hardcodes input table or column names, or assumes that keys are evenly distributed.
"""
