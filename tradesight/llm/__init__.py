"""Preparation of training text: de-duplication, decontamination, redaction, filtering and packing.

Each module holds one operator (functions of DataFrames) and the job that
applies it to a folder of tables. Nothing else in the library imports this
package.
"""
