"""Structured Streaming jobs that update results incrementally as new files arrive.

Data may arrive arbitrarily late, so the jobs use no watermarks and drop no rows. Every job can be stopped
at any point and restarted on the same output folder without losing or duplicating rows.
"""
