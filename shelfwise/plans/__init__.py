"""The report and its derived analyses, as runnable jobs."""
