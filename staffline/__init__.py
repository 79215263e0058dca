"""Workforce data on Spark.

Loads and cleans employee, employment-period, leave-quota, holiday and leave
landing files; keeps employment history as a type-2 slowly changing dimension;
reports headcount and heavy leave use; and screens a chat topic for flagged
words, turning violations into strikes with pay cuts, cooldowns and
terminations.

Every transform is a function from DataFrames to DataFrames that takes an
explicit business date, so a run never reads the clock and can be repeated.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
