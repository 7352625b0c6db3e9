"""Structured Streaming jobs.

Each `start_*` function takes a message stream and a target, and checkpoints to that target, so a
restarted job resumes where it stopped. `every` sets the trigger interval, such as `"2 seconds"`;
without it, the job processes all available input and terminates.
"""
