"""Procure-to-pay warehouse and analytics on Spark DataFrames."""
