"""Complete runs of every job over a folder of stored tables.

A plan is a function of a session and a data folder. It wires a job to the stored tables, lets it
write into a new folder on shared storage, and returns the job's output as read back.
"""
