"""Composite jobs: each function takes a session and a landing folder.

A landing folder holds the feeds' landed trip files and the landing logs
(see ``tripyard.sources.landed``). Jobs that write tables write them under
the shared storage root named by ``spark.checkpoint.dir``.
"""
