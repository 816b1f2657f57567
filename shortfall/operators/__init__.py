"""DataFrame transformations. Reading tables and publishing results is left to the jobs in `plans`.

Data may be heavily skewed: any key can hold a third of all rows. Facts are therefore pre-aggregated before joins and
windows wherever possible. When row-level data is needed, joins use `skew` and windows use `slices`.
"""
