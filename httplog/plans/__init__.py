"""Dashboard, reports and runnable jobs over a data folder."""
