"""In-memory, brute-force reference implementations of the jobs, sharing no code with the library."""
