"""Column expressions and row-wise steps that clean hand-typed ticket fields.

Everything runs JVM-side as native Spark expressions; none needs a Python UDF.
"""
