"""Job-agnostic DataFrame operators. None of them loads an entire group into a single task."""
