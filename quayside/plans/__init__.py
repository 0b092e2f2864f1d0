"""Jobs composed from the operators: the warehouse refresh and the runnable jobs."""
