"""NumPy kernels that run inside Spark tasks on a single wafer map or a bounded block of rows."""
