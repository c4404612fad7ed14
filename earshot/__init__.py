"""Listener cohorts and notification targeting on Apache Spark.

Earshot clusters the listeners of a music service by play history, selects one artist to promote
to each cohort, and measures the click-through rate of the resulting notifications.
"""
