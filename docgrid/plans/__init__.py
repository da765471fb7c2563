"""Batch jobs.

Every job takes a session and the folder of the input tables, and returns its result. Jobs that
store something also take `output`, the warehouse folder; without it they write to a new folder
in the shared scratch space, which suits a trial run.
"""
