import os

# Limit NumPy's BLAS to one thread to avoid oversubscribing the cores that Spark is using.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
