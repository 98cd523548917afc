"""Runnable jobs: each takes a Spark session and the folder of delivered tables.

Every job reads the delivered tables it needs, does its work as Spark plans,
writes what it must store into a fresh warehouse in the session's shared
folder, and returns its result as a DataFrame.
"""
