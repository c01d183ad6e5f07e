"""Jobs: each reads a folder of monitoring tables and runs one operator chain.

Every job takes ``(spark, root)`` plus keyword parameters with the defaults a
monitoring team uses, and returns a DataFrame without collecting it.
"""
