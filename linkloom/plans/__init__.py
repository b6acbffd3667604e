"""Jobs. Each takes a session and the folder of the input tables, and returns its result as a DataFrame.

Jobs that store something also take an `output_dir`. They replace what an earlier run wrote there, and use a
new folder below the session's checkpoint folder if none is given.
"""
