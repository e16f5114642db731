"""Structured Streaming versions of the squad jobs.

Player records or delivery files arrive in a landing folder; each job keeps
its result table current and records its progress in a checkpoint, so a
stopped job resumes where it left off without counting anything twice.
"""
