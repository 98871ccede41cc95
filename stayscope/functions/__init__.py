"""Column expressions that run entirely in the JVM.

Throughout the library, formulas and expressions repeated over many columns are written as SQL
strings: every ``Column`` operation is a JVM call, and hundreds of them take seconds.
"""
