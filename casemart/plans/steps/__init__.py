"""Individual steps of the standard jobs, each runnable in isolation over full tables.

To debug an incorrect published metric, run its upstream steps to find where the error starts.
The steps call the same operators as the jobs.
"""
